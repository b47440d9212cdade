"""Removal of boilerplate lines by how common they are within their site.

A line's frequency is the share of its host's pages that contain it. Lines above
a ratio are template text (navigation, licences, footers) and are dropped from
every page of that host; the same line stays on hosts where it is rare.

The lines of a document with many copies are as common as template text, but they stand on
pages that hold little else. A common line therefore goes only if at least ``min_pages`` of
its pages have text of their own, in lines that are not common: ``OWN_SHARE`` of their
characters or more. Exact and slightly edited copies keep their text, and so do templates
whose pages all have less text of their own than that. Once a line goes, it goes from all
pages of the host, which may leave a page without any own text empty.

Lines are compared without the white space around them, and blank lines always stay. A null
text stays null and counts as a page without lines. Pages with a null host form one host of
their own. A line on fewer than ``min_pages`` pages of a host stays, so small hosts keep their
text. Repeated rows count as pages. An empty table gives no rows. Other columns may have any name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.columns import WHITE_SPACE, whole_rows
from courtside.session import checkpointed

#: Share of a host's pages above which a line is boilerplate.
MAX_RATIO = 0.005
MIN_PAGES = 5
#: Share of a page's characters in lines of its own from which it can tell of template text.
OWN_SHARE = 0.3
#: Lines of all hosts up to which their table is sent to every executor, at 8 bytes each.
SENT_LINES = 2_000_000
#: Parts into which hosts are split where the table is larger.
HOST_PARTS = 64


def _key(line: Column) -> Column:
    return F.xxhash64(F.regexp_replace(line, f"^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$", ""))


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _filled(text: Column) -> Column:
    return F.filter(_lines(text), lambda line: line.rlike(f"[^{WHITE_SPACE}]"))


def _with_lines(pages: DataFrame, lines: DataFrame) -> DataFrame:
    """``pages`` with the array ``keys`` of their host's lines, or null.

    The table of lines is finished first. Where it is too large to send around, each host's
    pages are dealt over many tasks, so a large host is no task's burden.
    """
    lines = checkpointed(pages.sparkSession, lines.groupBy("host").agg(F.collect_list("key").alias("keys")))
    same_host = F.col("page_host").eqNullSafe(F.col("host"))
    if (lines.agg(F.sum(F.size("keys"))).first()[0] or 0) <= SENT_LINES:
        return pages.join(F.broadcast(lines), same_host, "left").drop("host")
    parts = F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1)))
    dealt = pages.withColumn("page_part", F.pmod(F.xxhash64("text"), F.lit(HOST_PARTS)))
    return (dealt.join(lines.withColumn("part", parts), same_host & (F.col("page_part") == F.col("part")), "left")
            .drop("host", "part", "page_part"))


def boilerplate(pages: DataFrame, max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """Per host, the keys of its boilerplate lines: ``host``, ``key``.

    ``pages`` has ``page_host`` and ``text``. A page has only so many lines, so a host has at
    most its mean number of lines per page, divided by ``max_ratio``, of these.
    """
    keys = F.array_distinct(F.transform(_filled(F.col("text")), _key))
    totals = pages.groupBy("page_host").agg(F.count("*").alias("pages"))
    common = (pages.select(F.col("page_host").alias("host"), F.explode(keys).alias("key"))
              .groupBy("host", "key").agg(F.count("*").alias("containing")).where(F.col("containing") >= min_pages)
              .join(totals, F.col("host").eqNullSafe(F.col("page_host")))
              .where(F.col("containing") > max_ratio * F.col("pages")).select("host", "key"))
    marked = F.transform(_filled(F.col("text")), lambda line: F.struct(
        _key(line).alias("key"), F.length(line).alias("size")))

    def size(lines: Column) -> Column:
        return F.aggregate(lines, F.lit(0), lambda total, line: total + line["size"])

    def told(lines: Column) -> Column:
        shared = F.filter(lines, lambda line: F.array_contains("keys", line["key"]))
        telling = size(lines) - size(shared) >= OWN_SHARE * size(lines)
        return F.when(telling, F.array_distinct(F.transform(shared, lambda line: line["key"])))

    # The lines are worked out once a page: as an array's element, and behind an explode without a filter.
    shown = F.explode_outer(F.transform(F.array(marked), told)[0]).alias("key")
    return (_with_lines(pages, common).where("keys is not null").select(F.col("page_host").alias("host"), shown)
            .where("key is not null").groupBy("host", "key").agg(F.count("*").alias("different"))
            .where(F.col("different") >= min_pages).select("host", "key"))


def drop_boilerplate(pages: DataFrame, host: str = "source", text: str = "text",
                     max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """Each page as a struct ``row`` with ``cleaned`` text and ``n_dropped`` lines."""
    texts = pages.select(F.col(host).alias("page_host"), F.col(text).alias("text"))
    rows = whole_rows(pages, F.col(host).alias("page_host"), F.col(text).alias("text"))
    joined = _with_lines(rows, boilerplate(texts, max_ratio, min_pages))
    lines = _lines(F.col("text"))
    kept = F.filter(lines, lambda line: ~F.array_contains("keys", _key(line)))
    return joined.select("row", "text", F.when(F.col("keys").isNotNull(), kept).alias("kept")).select(
        "row", F.when(F.col("kept").isNull(), F.col("text")).otherwise(F.array_join("kept", "\n")).alias("cleaned"),
        F.when(F.col("kept").isNull(), F.lit(0)).otherwise(F.size(lines) - F.size("kept"))
        .cast("long").alias("n_dropped"))

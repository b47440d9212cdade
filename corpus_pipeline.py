"""From raw documents to packed training sequences, in five stages.

Each stage is a function ``stage(spark, docs, sf_dir)``. All but the last return the
columns of ``docs``. ``run`` writes every stage's rows as Parquet in the shared folder and
reads them again for the next one, so a lost executor never repeats an earlier stage.

Null, empty and repeated rows are handled as each stage's operator describes. A document
whose text a stage changes gets a new ``n_chars`` if it has that column.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm import ngram_quality, packing, secret_scan, simhash, site_lines
from courtside.llm.queries import WORD_TOKENIZER, table, tokenizer_file
from courtside.session import store_root


def _with_text(changed: DataFrame, text: Column, columns: list[str]) -> DataFrame:
    """The struct ``row`` as columns again, with new text and its length."""
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return changed.select(*(new[name].alias(name) if name in new else F.col(f"row.`{name}`") for name in columns))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Only the documents that pass the counted rules and the likelihood ratio."""
    return ngram_quality.keep_good(docs, table(spark, sf_dir, "labels"))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that their source repeats as boilerplate."""
    return _with_text(site_lines.drop_boilerplate(docs), F.col("cleaned"), docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, that of the smallest id."""
    return simhash.keep_one_per_group(docs)


def secret_scans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mask in place of each secret."""
    found = secret_scan.find_secrets(docs, secret_scan.transition_odds(docs))
    text = F.when(F.col("row.text").isNotNull(), secret_scan.masked(F.col("text"), F.col("spans")))
    return _with_text(found, text, docs.columns)


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' pieces and their places in sequences of a fixed length."""
    return packing.pack_documents(docs, tokenizer_file(WORD_TOKENIZER))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("secret_scans", secret_scans),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of ``documents`` after every stage."""
    folder = f"{store_root(spark)}/corpus/{uuid.uuid4().hex}"
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

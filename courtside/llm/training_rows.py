"""Which labelled documents a model may learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out() -> Column:
    """True for the quarter of ids that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def bounded_sample(labelled: DataFrame, limit: int) -> DataFrame:
    """Up to ``limit`` rows that are not held out, chosen by a hash of their id.

    ``labelled`` should hold ids and labels only.
    """
    return (labelled.where("doc_id is not null").where(~held_out()).dropDuplicates(["doc_id"])
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))

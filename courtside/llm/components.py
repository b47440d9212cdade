"""Connected components of an edge list too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.session import checkpointed


def _hooked(edges: DataFrame) -> DataFrame:
    """Each node's neighbours (``node`` > ``other``) tied to its smallest one."""
    least = edges.groupBy("node").agg(F.min("other").alias("least"))
    tied = edges.join(least, "node").select(F.explode(F.array(
        F.struct(F.col("other").alias("node"), F.col("least").alias("other")),
        F.struct("node", F.col("least").alias("other")))).alias("edge")).select("edge.*")
    return tied.where("node > other").distinct()


def _spread(edges: DataFrame) -> DataFrame:
    """Each node's larger neighbours tied to the smallest in its neighbourhood."""
    both = edges.union(edges.select("other", "node"))
    least = both.groupBy("node").agg(F.least(F.min("other"), F.min("node")).alias("least"))
    return (both.where("other > node").join(least, "node")
            .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for linked nodes.

    ``edges`` has two columns of one ordered type. Rounds of tying neighbours to the
    smallest node near them turn each component into a star; the number of rounds
    grows with the logarithm of its size. Every round is written to the checkpoint
    folder. A component's smallest node is not among the rows.
    """
    spark = edges.sparkSession
    first, second = (F.col(name) for name in edges.columns)
    edges = checkpointed(spark, edges.select(
        F.greatest(first, second).alias("node"), F.least(first, second).alias("other"))
        .where("node > other").distinct())

    def state(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first())

    last = state(edges)
    while last[0]:
        edges = checkpointed(spark, _hooked(_spread(edges)))
        now = state(edges)
        if now == last:
            break
        last = now
    return edges.select("node", F.col("other").alias("component"))

"""Grading picks while both picks and results arrive, with Structured Streaming.

The two streams are joined by game. Each remembers its rows until no row of the other can
still match them, so a pick is graded whichever side comes first. A pair is given once: a
repeated pick or result adds nothing, while a corrected result grades the pick again. What
is remembered lies in the query's checkpoint, from which a restarted run goes on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.columns import has_text, instant, strip_surrounding

#: Rows further behind the newest one of their stream may be dropped.
LATENESS = "7 days"
#: How long after a game's start its result is taken.
RESULT_DAYS = 7
#: How long before a game's start a pick can be made.
LEAD_DAYS = 92


def _days(count: int) -> Column:
    return F.expr(f"interval {24 * count} hours")


def _present(column: Column, stand_in: Column) -> Column:
    """A column without nulls, marked as such.

    Spark refuses to restart when a stored column's nullability changes, and what it infers
    from filters alone depends on which of the streams has new rows.
    """
    return F.coalesce(column, stand_in)


def _plain(name: str) -> Column:
    return F.lower(strip_surrounding(name))


def live_grades(picks: DataFrame, results: DataFrame, lead_days: int = LEAD_DAYS) -> DataFrame:
    """``game_id``, ``scored_at``, ``game_winner``, ``winner`` and ``correct``, once for each match.

    ``picks`` has game_id, event_start, scored_at and game_winner; ``results`` has game_id,
    winner and received_at. A result counts if it came within ``RESULT_DAYS`` after the
    start. Picks made after the start, or over ``lead_days`` before it, are left out, as are
    results without a winner. Winners are compared without case or surrounding white space.
    """
    no_text, no_time = F.lit(""), instant("1970-01-01")
    start, made, received = F.col("event_start"), F.col("scored_at"), F.col("received_at")
    forecasts = (picks.where(F.col("game_id").isNotNull() & (made < start) & (made >= start - _days(lead_days)))
                 .select(_present(F.col("game_id"), no_text).alias("game_id"),
                         _present(start, no_time).alias("event_start"),
                         _present(made, no_time).alias("scored_at"), "game_winner")
                 .withWatermark("scored_at", LATENESS)
                 .dropDuplicates(["game_id", "event_start", "scored_at", "game_winner"]))
    decided = (results.where(has_text("winner") & F.col("game_id").isNotNull() & received.isNotNull())
               .select(_present(F.col("game_id"), no_text).alias("result_id"),
                       _present(_plain("winner"), no_text).alias("winner"),
                       _present(received, no_time).alias("received_at"))
               .withWatermark("received_at", LATENESS))
    # The last two conditions follow from the others. They tell Spark when to forget a row.
    matched = forecasts.join(decided, (
        (F.col("game_id") == F.col("result_id")) & (received > start) & (received < start + _days(RESULT_DAYS))
        & (received > made) & (received < made + _days(RESULT_DAYS + lead_days))))
    return (matched.select("game_id", "scored_at", "game_winner", "winner")
            .dropDuplicates(["game_id", "scored_at", "game_winner", "winner"])
            .withColumn("correct", F.coalesce(_plain("game_winner") == F.col("winner"), F.lit(False))))


def run_live_grades(picks: DataFrame, results: DataFrame, sink: str, checkpoint: str,
                    lead_days: int = LEAD_DAYS) -> DataFrame:
    """Grade with all rows now available, add the grades to ``sink`` and return all of them."""
    grades = live_grades(picks, results, lead_days)
    query = (grades.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(sink))
    query.awaitTermination()
    return picks.sparkSession.read.schema(grades.schema).parquet(sink)

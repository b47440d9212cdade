"""Jobs that write tables and read them back: ingestion with quarantine,
reusable snapshots, training sets stored per cut date and team features.

Tables live under the session's store folder (see ``courtside.session``), at
a path derived from the source folder, so reruns replace what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators import games as g
from courtside.operators import ingest as i
from courtside.operators import spellings as sp
from courtside.plans import features as FT
from courtside.plans import params as P
from courtside.session import checkpointed, table_path
from courtside.sources.tables import (
    APPEARANCES_SCHEMA, RESULT_FEED_SCHEMA, scan_appearances, table_location)

KEY_COLUMNS = ("game_id", "player_id", "team_name", "is_home", "event_start")


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The parquet table at ``path``, or None when nothing was written there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def write_partitions(df: DataFrame, path: str, *columns: str) -> None:
    """Write partitioned by ``columns``, replacing only the partitions present."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*columns).parquet(path))


def ingest_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw player rows; write clean rows by season and a quarantine.

    Returns the key columns of every stored row with ``status`` ``ok`` (clean,
    repeats kept once) or ``bad`` (quarantined, all kept, with ``reason``).
    """
    raw = spark.read.schema(APPEARANCES_SCHEMA).parquet(table_location(data_dir, "appearances"))
    good, bad = i.split_rows(raw)
    clean_path = table_path(spark, "appearances_clean", data_dir)
    quarantine_path = table_path(spark, "appearances_quarantine", data_dir)
    good.write.mode("overwrite").partitionBy("season").parquet(clean_path)  # seasons the source lost go too
    bad.write.mode("overwrite").parquet(quarantine_path)
    clean = spark.read.parquet(clean_path)
    quarantined = spark.read.parquet(quarantine_path)
    return (clean.select(*KEY_COLUMNS, F.lit("ok").alias("status"),
                         F.lit(None).cast("string").alias("reason"))
            .unionByName(quarantined.select(*KEY_COLUMNS, F.lit("bad").alias("status"),
                                            "reason")))


def ingest_result_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest decided result per game with UTC starts; unreadable rows quarantined."""
    feed = spark.read.schema(RESULT_FEED_SCHEMA).parquet(table_location(data_dir, "result_feed"))
    parsed = i.parse_feed(feed)
    latest_path = table_path(spark, "results_latest", data_dir)
    quarantine_path = table_path(spark, "results_quarantine", data_dir)
    parsed.where(F.col("start").isNull()).drop("start") \
        .write.mode("overwrite").parquet(quarantine_path)
    i.latest_results(parsed).write.mode("overwrite").parquet(latest_path)
    return spark.read.parquet(latest_path)


def _cut_day(cut) -> dt.date:
    return dt.date.fromisoformat(str(cut)[:10])


def training_store(spark: SparkSession, data_dir: str, days: int) -> str:
    return table_path(spark, "training_sets", data_dir, str(days))


def save_training_set(spark: SparkSession, data_dir: str, cuts=P.SAVED_CUTS,
                      days: int = P.LOOKBACK_DAYS) -> DataFrame:
    """Store the difference set of each cut under ``cut_date``; return all stored rows.

    Only the partitions of the cuts written are replaced, so earlier cuts stay.
    """
    rows = scan_appearances(spark, data_dir)
    sets = [FT.difference_pairs_table(rows, f"{_cut_day(c)} 00:00:00", days)
            .withColumn("cut_date", F.lit(_cut_day(c))) for c in cuts]
    combined = sets[0]
    for s in sets[1:]:
        combined = combined.unionByName(s)
    path = training_store(spark, data_dir, days)
    write_partitions(combined, path, "cut_date")
    return load_stored(spark, path)


def load_stored(spark: SparkSession, path: str, cut=None) -> DataFrame:
    stored = spark.read.parquet(path)
    if cut is not None:
        stored = stored.where(F.col("cut_date") == F.lit(_cut_day(cut)))
    out = [F.col("game_id").cast("string"), F.col("label").cast("double"),
           F.col("features").cast("array<double>")]
    if cut is None:
        out.append(F.col("cut_date").cast("date"))
    return stored.select(*out)


def load_training_set(spark: SparkSession, data_dir: str, cut="2021-09-01",
                      days: int = P.LOOKBACK_DAYS) -> DataFrame:
    """The stored set of one cut date, saved first if that cut is not stored yet.

    The filter on the partition column prunes the scan to that cut's folder.
    """
    path = training_store(spark, data_dir, days)
    stored = read_if_present(spark, path)
    if stored is None or stored.where(F.col("cut_date") == F.lit(_cut_day(cut))).isEmpty():
        save_training_set(spark, data_dir, (cut,), days)
    return load_stored(spark, path, cut)


def snapshot_rosters(spark: SparkSession, data_dir: str, refresh: bool = False) -> DataFrame:
    """Rosters from a snapshot of the source, written with game facts on first use.

    Later runs read the snapshot instead of the source; ``refresh`` rebuilds it.
    """
    rosters_path = table_path(spark, "snapshot_rosters", data_dir)
    facts_path = table_path(spark, "snapshot_game_facts", data_dir)
    snap = None if refresh else read_if_present(spark, rosters_path)
    if snap is None or read_if_present(spark, facts_path) is None:
        rows = scan_appearances(spark, data_dir)
        g.game_facts(rows).write.mode("overwrite").parquet(facts_path)
        g.rosters(rows).write.mode("overwrite").parquet(rosters_path)
        snap = spark.read.parquet(rosters_path)
    return snap.select("game_id", "team_name", "players")


def snapshot_game_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The game facts of the snapshot, taken with the rosters."""
    snapshot_rosters(spark, data_dir)
    return spark.read.parquet(table_path(spark, "snapshot_game_facts", data_dir))


def save_team_features(spark: SparkSession, data_dir: str, cut=P.TRAINING_CUT,
                       days: int = P.LOOKBACK_DAYS) -> DataFrame:
    """Write team form keyed by team name (sorted, so lookups prune row groups)."""
    path = table_path(spark, "team_features", data_dir, str(cut), str(days))
    form = FT.team_form(spark, data_dir, cut, days)
    form.repartitionByRange("team_name").sortWithinPartitions("team_name") \
        .write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def unify_team_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """spelling, team, games of every spelling of a team name.

    The player rows are written with each name replaced by its team, at
    ``unified_rows_path``.
    """
    rows = scan_appearances(spark, data_dir)
    names = checkpointed(spark, sp.team_spellings(rows))
    sp.unify(rows, names).write.mode("overwrite").parquet(unified_rows_path(spark, data_dir))
    return names


def unified_rows_path(spark: SparkSession, data_dir: str) -> str:
    """Where ``unify_team_names`` writes the player rows of ``data_dir``."""
    return table_path(spark, "unified_appearances", data_dir)

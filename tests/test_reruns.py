"""Jobs that run again: on a stream without new files, and on a source that lost rows."""

import datetime as dt

from pyspark.sql import functions as F

from courtside.plans import predictions, storage
from table_folders import data_dir

NOW = dt.datetime(2021, 9, 13)


def test_ingesting_a_source_that_lost_a_season_returns_only_its_rows(spark, tmp_path):
    rows = spark.read.parquet(f"{data_dir('sf0.001')}/appearances.parquet")
    source = f"{tmp_path}/appearances.parquet"
    rows.write.parquet(source)
    before = storage.ingest_appearances(spark, str(tmp_path)).count()
    rows.where("season <=> 2019").write.mode("overwrite").parquet(source)
    after = storage.ingest_appearances(spark, str(tmp_path))
    assert 0 < after.count() < before
    games = rows.where("season <=> 2019").select("game_id").distinct()
    assert after.join(games, "game_id", "left_anti").isEmpty()


def test_result_jobs_read_only_the_rows_of_their_week(spark):
    for job in (predictions.winners_for_games, predictions.grade_predictions):
        plan = job(spark, data_dir("sf0.001"), now=NOW)._jdf.queryExecution().executedPlan().toString()
        scans = [line for line in plan.splitlines() if "winner" in line and "appearances" in line]
        assert scans and all("GreaterThan(event_start" in line for line in scans)
    assert predictions.winners_for_games(spark, data_dir("sf0.01"), now=NOW).where(F.col("winner").isNull()).isEmpty()

"""Declared schemas of the input tables and column-pruned scans of them."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# One row per player per game. The first 19 columns are the ones computations
# use; the last eight are carried along but read by no operator.
APPEARANCES_SCHEMA = T.StructType([
    T.StructField("player_id", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("birth_date", T.StringType()),
    T.StructField("player_gender", T.StringType()),
    T.StructField("ranking_points", T.DoubleType()),
    T.StructField("team_name", T.StringType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("season", T.IntegerType()),
    T.StructField("event_start", T.TimestampType()),
    T.StructField("event_end", T.TimestampType()),
    T.StructField("division_name", T.StringType()),
    T.StructField("division_gender", T.StringType()),
    T.StructField("division_class", T.StringType()),
    T.StructField("division_level", T.StringType()),
    T.StructField("game_id", T.StringType()),
    T.StructField("game_name", T.StringType()),
    T.StructField("is_home", T.IntegerType()),
    T.StructField("won_by", T.StringType()),
    T.StructField("home_points", T.ShortType()),
    T.StructField("away_points", T.ShortType()),
    T.StructField("is_forfeit", T.BooleanType()),
    T.StructField("final_standing", T.ShortType()),
    T.StructField("home_team", T.StringType()),
    T.StructField("away_team", T.StringType()),
    T.StructField("winner", T.StringType()),
    T.StructField("loser", T.StringType()),
])

RANKS = T.ArrayType(T.MapType(T.StringType(), T.DoubleType()))

# One stored prediction per game.
PREDICTIONS_SCHEMA = T.StructType([
    T.StructField("game_id", T.StringType()),
    T.StructField("team_a", T.StringType()),
    T.StructField("team_b", T.StringType()),
    T.StructField("game_winner", T.StringType()),
    T.StructField("probability", T.DoubleType()),
    T.StructField("actual_winner", T.StringType()),
    T.StructField("game_date", T.TimestampType()),
    T.StructField("tournament_name", T.StringType()),
    T.StructField("team_a_players_ranks", RANKS),
    T.StructField("team_a_ranking_points", T.DoubleType()),
    T.StructField("team_b_players_ranks", RANKS),
    T.StructField("team_b_ranking_points", T.DoubleType()),
    T.StructField("prediction_correct", T.BooleanType()),
])

RESULT_FEED_SCHEMA = T.StructType([
    T.StructField("game_id", T.StringType()),
    T.StructField("event_start", T.StringType()),
    T.StructField("winner", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

MATCHUP_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("team_a", T.StringType()),
    T.StructField("team_b", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

VERTEX = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
SHAPES_SCHEMA = T.StructType([
    T.StructField("object_id", T.LongType()),
    T.StructField("vertices", T.ArrayType(VERTEX)),
])

CUT_DATES_SCHEMA = T.StructType([
    T.StructField("cut_id", T.LongType()),
    T.StructField("cut_text", T.StringType()),
])

SCHEMAS = {
    "appearances": APPEARANCES_SCHEMA,
    "predictions": PREDICTIONS_SCHEMA,
    "result_feed": RESULT_FEED_SCHEMA,
    "matchup_requests": MATCHUP_REQUESTS_SCHEMA,
    "shapes": SHAPES_SCHEMA,
    "cut_dates": CUT_DATES_SCHEMA,
}


def table_location(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: Iterable[str] | None = None) -> DataFrame:
    """Read one parquet table of ``data_dir``, cast to its declared types.

    Selecting ``columns`` here keeps the parquet ``ReadSchema`` to just those
    columns; filters applied later are pushed into the scan by Catalyst.
    """
    df = spark.read.parquet(table_location(data_dir, name))
    schema = SCHEMAS.get(name)
    wanted = list(columns) if columns is not None else (
        [f.name for f in schema.fields] if schema is not None else df.columns)
    if schema is None:
        return df.select(*wanted)
    types = {f.name: f.dataType for f in schema.fields}
    return df.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c)
                       for c in wanted])


def table_stream(spark: SparkSession, folder: str, name: str, file_glob: str,
                 files_per_batch: int | None = None) -> DataFrame:
    """The files of table ``name`` in ``folder`` as a stream, oldest file first.

    ``file_glob`` names what belongs to the table: single files, or folders that
    hold the table's files.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("latestFirst", "false")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    # The braces make any name a pattern; only the path of a pattern may be a single file.
    return reader.parquet(f"{folder.rstrip('/')}/{{{file_glob}}}")


def scan_appearances(spark: SparkSession, data_dir: str,
                     columns: Iterable[str] | None = None) -> DataFrame:
    """The player-per-game table with chosen columns in declared types."""
    return read_table(spark, data_dir, "appearances", columns)

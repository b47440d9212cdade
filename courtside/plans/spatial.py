"""Jobs over the court geometry table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtside.operators import nearest
from courtside.operators import spatial as sp
from courtside.session import table_path
from courtside.sources.tables import read_table


def bounding_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """min_x, min_y, max_x, max_y over every vertex of every shape."""
    return sp.bounding_box(read_table(spark, data_dir, "shapes"))


def grid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of the four-level grid per shape, written clustered by level and cell.

    Range partitioning on (level, cell_x, cell_y) with sorted files puts
    neighbouring cells in the same files, so a cell lookup reads few row
    groups through parquet min/max statistics.
    """
    cells = sp.grid_cells(read_table(spark, data_dir, "shapes"))
    path = table_path(spark, "grid_cells", data_dir)
    (cells.repartitionByRange("level", "cell_x", "cell_y")
     .sortWithinPartitions("level", "cell_x", "cell_y", "object_id")
     .write.mode("overwrite").parquet(path))
    return spark.read.parquet(path).select("object_id", "level", "cell_x", "cell_y")


def nearest_courts(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """place_id, pos, court_id, distance of the ``k`` courts nearest to each marked place."""
    return nearest.nearest_courts(read_table(spark, data_dir, "shapes"), k)

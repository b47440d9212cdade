"""Court geometry: the bounding box of all shapes and a nested square grid.

The grid splits the bounding box 8 x 8 at level 1 and each cell again 8 x 8
down to level 4. A shape is filed at the deepest level where its box covers
at most 16 cells (level 1 when none does), so the rows per shape stay
bounded and a spatial lookup touches a few cells of one level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEVELS = 4
SPLIT = 8
MAX_CELLS = 16


def shape_boxes(shapes: DataFrame) -> DataFrame:
    """object_id and the min and max x and y of its vertices; null without vertices."""
    xs = F.transform("vertices", lambda v: v["x"])
    ys = F.transform("vertices", lambda v: v["y"])
    return shapes.select("object_id", F.array_min(xs).alias("min_x"),
                         F.array_min(ys).alias("min_y"), F.array_max(xs).alias("max_x"),
                         F.array_max(ys).alias("max_y"))


def bounding_box(shapes: DataFrame) -> DataFrame:
    """One row: smallest and largest x and y over every vertex (null if none)."""
    boxes = shape_boxes(shapes)
    return boxes.agg(F.min("min_x").alias("min_x"), F.min("min_y").alias("min_y"),
                     F.max("max_x").alias("max_x"), F.max("max_y").alias("max_y"))


def cell_index(value: Column, low: Column, high: Column, cells: int) -> Column:
    """0-based cell of ``value`` on [low, high] split in ``cells``; the top
    edge falls in the last cell and a zero-width range in cell 0."""
    width = high - low
    raw = F.floor((value - low) * F.lit(float(cells)) / width)
    return F.when(width <= 0, F.lit(0)).otherwise(
        F.least(F.greatest(raw, F.lit(0)), F.lit(cells - 1))).cast("int")


def grid_cells(shapes: DataFrame) -> DataFrame:
    """object_id, level, cell_x, cell_y of every cell a shape's box covers.

    The bounding box is one row joined to every shape by broadcast, so the
    assignment is a map-side projection followed by a bounded explode.
    """
    box = bounding_box(shapes).select(*[F.col(c).alias("b_" + c) for c in
                                        ("min_x", "min_y", "max_x", "max_y")])
    boxes = shape_boxes(shapes).where(F.col("min_x").isNotNull()).crossJoin(F.broadcast(box))
    spans = []
    for level in range(1, LEVELS + 1):
        n = SPLIT ** level
        x0 = cell_index(F.col("min_x"), F.col("b_min_x"), F.col("b_max_x"), n)
        x1 = cell_index(F.col("max_x"), F.col("b_min_x"), F.col("b_max_x"), n)
        y0 = cell_index(F.col("min_y"), F.col("b_min_y"), F.col("b_max_y"), n)
        y1 = cell_index(F.col("max_y"), F.col("b_min_y"), F.col("b_max_y"), n)
        spans.append(F.struct(F.lit(level).alias("level"), x0.alias("x0"), x1.alias("x1"),
                              y0.alias("y0"), y1.alias("y1"),
                              ((x1 - x0 + 1) * (y1 - y0 + 1)).alias("cells")))
    fitting = F.filter(F.array(*spans), lambda s: s["cells"] <= MAX_CELLS)
    chosen = F.when(F.size(fitting) > 0, F.element_at(fitting, -1)).otherwise(spans[0])
    placed = boxes.select("object_id", chosen.alias("s"))
    return (placed.select("object_id", F.col("s.level").alias("level"),
                          F.explode(F.sequence("s.x0", "s.x1")).alias("cell_x"), "s")
            .select("object_id", "level", "cell_x",
                    F.explode(F.sequence("s.y0", "s.y1")).alias("cell_y")))

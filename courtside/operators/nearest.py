"""The courts nearest to each place, found level by level in a grid over the courts.

Every court is filed in the cell of its first vertex. A cell knows how many courts it
holds, the box around their first vertices and the box around their whole outlines. The
first box tells how far away its courts can be at most, the second how near at least. At
each level a place keeps only the cells that could hold one of its nearest courts, and
opens those at the next. Only courts in the last cells kept are measured, so the work grows
with the places and not with places times courts, and no court is too far to be found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.columns import settled
from courtside.operators.spatial import cell_index
from courtside.session import checkpointed

#: Each level splits a cell into 8 x 8.
LEVEL_BITS = 3
#: Levels are added until no cell holds more courts than this, or until the deepest.
CELL_COURTS = 32
MAX_LEVELS = 9
#: Allowance for rounded distances when cells are left out.
SLACK = 1e-5


def whole_shapes(shapes: DataFrame) -> DataFrame:
    """The distinct shapes that have vertices and all their coordinates."""
    def missing(vertex: Column) -> Column:
        return vertex["x"].isNull() | vertex["y"].isNull() | F.isnan(vertex["x"]) | F.isnan(vertex["y"])

    return (shapes.where((F.size("vertices") > 0) & ~F.exists("vertices", missing))
            .select("object_id", "vertices").distinct())


def outline_distance(x: Column, y: Column, vertices: Column) -> Column:
    """Distance of a point to a closed outline: 0 inside, by the even-odd rule, or on it."""
    ring = F.transform(vertices, lambda v: F.struct((v["x"] - x).alias("x"), (v["y"] - y).alias("y")))
    following = F.concat(F.slice(ring, 2, F.size(ring)), F.slice(ring, 1, 1))
    edges = F.zip_with(ring, following, lambda a, b: F.struct(a.alias("a"), b.alias("b")))

    def distance(edge: Column) -> Column:
        a, b = edge["a"], edge["b"]
        dx, dy = b["x"] - a["x"], b["y"] - a["y"]
        along = F.coalesce(F.try_divide(-a["x"] * dx - a["y"] * dy, dx * dx + dy * dy), F.lit(0.0))
        along = F.least(F.greatest(along, F.lit(0.0)), F.lit(1.0))
        return F.hypot(a["x"] + along * dx, a["y"] + along * dy)

    def crosses(edge: Column) -> Column:
        """Whether the ray from the point towards greater x crosses the edge."""
        a, b = edge["a"], edge["b"]
        at = a["x"] - F.try_divide(a["y"] * (b["x"] - a["x"]), b["y"] - a["y"])
        return ((a["y"] > 0) != (b["y"] > 0)) & (at > 0)

    inside = F.size(F.filter(edges, crosses)) % 2 == 1
    return F.when(inside, F.lit(0.0)).otherwise(F.array_min(F.transform(edges, distance)))


def _filed(courts: DataFrame, k: int) -> DataFrame:
    """Courts with their first vertex, their box and their cell at the deepest level.

    Of courts with equal outlines only the ``k`` smallest ids can be among the nearest.
    """
    copies = Window.partitionBy("vertices").orderBy("object_id")
    boxed = (courts.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k)
             .select("object_id", "vertices", F.col("vertices")[0]["x"].alias("x"), F.col("vertices")[0]["y"].alias("y"),
                     F.array_min("vertices.x").alias("low_x"), F.array_max("vertices.x").alias("high_x"),
                     F.array_min("vertices.y").alias("low_y"), F.array_max("vertices.y").alias("high_y")))
    edge = boxed.agg(F.min("x"), F.max("x"), F.min("y"), F.max("y")).first()
    cells = 1 << LEVEL_BITS * MAX_LEVELS
    return boxed.select("*", cell_index(F.col("x"), F.lit(edge[0]), F.lit(edge[1]), cells).alias("cell_x"),
                        cell_index(F.col("y"), F.lit(edge[2]), F.lit(edge[3]), cells).alias("cell_y"))


def _upwards(levels: int) -> list[Column]:
    return [F.shiftright(axis, LEVEL_BITS * levels).alias(axis) for axis in ("cell_x", "cell_y")]


def _depth(courts: DataFrame) -> int:
    """Levels needed until no cell holds more than ``CELL_COURTS`` courts."""
    for depth in range(1, MAX_LEVELS):
        fullest = courts.groupBy(*_upwards(MAX_LEVELS - depth)).count().agg(F.max("count")).first()[0]
        if (fullest or 0) <= CELL_COURTS:
            return depth
    return MAX_LEVELS


BOXES = {"first_low_x": F.min, "first_high_x": F.max, "first_low_y": F.min, "first_high_y": F.max,
         "low_x": F.min, "high_x": F.max, "low_y": F.min, "high_y": F.max}


def _cells(courts: DataFrame) -> DataFrame:
    """Per cell, its number of ``courts`` and its two boxes."""
    corners = {name: name.removeprefix("first_low_").removeprefix("first_high_") for name in BOXES}
    return courts.groupBy("cell_x", "cell_y").agg(
        F.count("*").alias("courts"), *[merge(corners[name]).alias(name) for name, merge in BOXES.items()])


def _parents(cells: DataFrame) -> DataFrame:
    """The cells one level up, each with its cells, at most 64, as ``inner``."""
    inner = F.struct("cell_x", "cell_y", "courts", *BOXES)
    return (cells.withColumn("inner", inner).groupBy(*_upwards(1))
            .agg(F.sum("courts").alias("courts"), *[merge(name).alias(name) for name, merge in BOXES.items()],
                 F.collect_list("inner").alias("inner")))


def _worth_opening(inner: Column, k: int) -> Column:
    """The cells that could hold one of the ``k`` courts nearest to the place at x, y."""
    x, y, nothing = F.col("x"), F.col("y"), F.lit(0.0)

    def measured(cell: Column) -> Column:
        farthest = F.hypot(F.greatest(x - cell["first_low_x"], cell["first_high_x"] - x),
                           F.greatest(y - cell["first_low_y"], cell["first_high_y"] - y))
        nearest = F.hypot(F.greatest(cell["low_x"] - x, x - cell["high_x"], nothing),
                          F.greatest(cell["low_y"] - y, y - cell["high_y"], nothing))
        return F.struct(farthest.alias("farthest"), nearest.alias("nearest"), cell["courts"].alias("courts"),
                        cell["cell_x"].alias("cell_x"), cell["cell_y"].alias("cell_y"))

    def count(state: Column, cell: Column) -> Column:
        short = state["courts"] < k
        return F.struct((state["courts"] + cell["courts"]).alias("courts"),
                        F.when(short, cell["farthest"]).otherwise(state["reach"]).alias("reach"))

    # Within this reach lie k courts for certain; with fewer than k, every cell is kept.
    cells = F.array_sort(F.transform(inner, measured))
    reach = F.aggregate(cells, F.struct(F.lit(0).cast("bigint").alias("courts"), nothing.alias("reach")), count,
                        lambda state: F.when(state["courts"] < k, F.lit(float("inf"))).otherwise(state["reach"]))
    return F.transform(F.array(F.struct(cells.alias("cells"), reach.alias("reach"))), lambda found: F.filter(
        found["cells"], lambda cell: cell["nearest"] <= found["reach"] + SLACK))[0]


def nearest_courts(shapes: DataFrame, k: int = 5) -> DataFrame:
    """``place_id``, ``pos``, ``court_id`` and ``distance`` of the ``k`` courts nearest to each place.

    A shape with one vertex is a place, one with more is a court. Shapes without vertices
    or with a missing coordinate are left out. Equally near courts follow their ids.
    Distances are rounded to six decimals. With fewer than ``k`` courts, places get them all.
    """
    spark = shapes.sparkSession
    whole = whole_shapes(shapes)
    filed = checkpointed(spark, _filed(whole.where(F.size("vertices") > 1), k))
    depth = _depth(filed)
    courts = filed.withColumns(dict(zip(("cell_x", "cell_y"), _upwards(MAX_LEVELS - depth))))
    levels = [_cells(courts)]
    for _ in range(depth):
        levels.append(checkpointed(spark, _parents(levels[-1].drop("inner"))))

    place = ("place_id", "x", "y")
    reached = whole.where(F.size("vertices") == 1).select(
        F.col("object_id").alias("place_id"), F.col("vertices")[0]["x"].alias("x"),
        F.col("vertices")[0]["y"].alias("y"), F.lit(0).alias("cell_x"), F.lit(0).alias("cell_y"))
    for cells in reversed(levels[1:]):
        opened = (reached.join(cells.select("cell_x", "cell_y", "inner"), ["cell_x", "cell_y"])
                  .groupBy(*place).agg(F.flatten(F.collect_list("inner")).alias("inner")))
        reached = (opened.select(*place, F.explode(_worth_opening(F.col("inner"), k)).alias("cell"))
                   .select(*place, "cell.cell_x", "cell.cell_y"))

    met = reached.join(courts.select("cell_x", "cell_y", F.col("object_id").alias("court_id"), "vertices"),
                       ["cell_x", "cell_y"])
    ranked = Window.partitionBy(*place).orderBy("distance", "court_id")
    return (met.select(*place, "court_id", settled(outline_distance(F.col("x"), F.col("y"), F.col("vertices"))).alias("distance"))
            .withColumn("pos", F.row_number().over(ranked)).where(F.col("pos") <= k)
            .select("place_id", "pos", "court_id", "distance"))

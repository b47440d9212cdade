"""The nearest courts against the plain comparison of every place with every court."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest

from agreement import assert_same, duck
from courtside.operators import nearest
from courtside.plans.spatial import nearest_courts
from courtside.plans.sql_statements import statement
from courtside.sources.tables import SHAPES_SCHEMA


def court(rng, x, y, size):
    return [(x + rng.uniform(-size, size), y + rng.uniform(-size, size)) for _ in range(rng.randint(2, 7))]


def made_up_shapes():
    """Clusters, a far court, a huge one around others, copies, and places inside, on and far from outlines."""
    rng = random.Random(4)
    outlines = [court(rng, 100 * rng.random(), 100 * rng.random(), 2) for _ in range(250)]
    outlines += [court(rng, 5000 + rng.random(), 5000 + rng.random(), 0.1) for _ in range(150)]
    outlines += [[(-900, -900), (900, -900), (900, 900), (-900, 900)], [(90000, 0), (90001, 0), (90001, 1)]]
    outlines += [[(40, 40), (41, 40), (41, 41), (40, 41), (40, 40)]] * 40
    places = [(rng.uniform(-50, 150), rng.uniform(-50, 150)) for _ in range(60)]
    places += [(5000.5, 5000.5), (40, 40.5), (40.5, 40.5), (-1e6, 7), (2500, 2500), (900, 0)]
    rows = list(enumerate(outlines + [[place] for place in places]))
    rng.shuffle(rows)
    return rows + rows[:20] + [(9001, None), (9002, []), (9003, [(1.0, None)]), (9004, [None]), (9005, [(1, 2), (None, 3)])]


@pytest.mark.parametrize("courts_in_a_cell", [2, 32])
def test_nearest_courts_equal_a_comparison_of_all(spark, tmp_path, monkeypatch, courts_in_a_cell):
    monkeypatch.setattr(nearest, "CELL_COURTS", courts_in_a_cell)
    rows = [(i, v and [p and tuple(None if c is None else float(c) for c in p) for p in v]) for i, v in made_up_shapes()]
    pq.write_table(spark.createDataFrame(rows, SHAPES_SCHEMA).toArrow(), tmp_path / "shapes.parquet")
    with duck(str(tmp_path)) as con:
        assert_same(nearest_courts(spark, str(tmp_path)), con, statement("nearest_courts"))


def test_fewer_courts_than_asked_for(spark):
    rows = [(1, [(0.0, 0.0)]), (2, [(3.0, 4.0), (3.0, 9.0)])]
    found = nearest.nearest_courts(spark.createDataFrame(rows, SHAPES_SCHEMA)).collect()
    assert [tuple(row) for row in found] == [(1, 1, 2, 5.0)]
    assert nearest.nearest_courts(spark.createDataFrame(rows[:1], SHAPES_SCHEMA)).count() == 0
    assert nearest.nearest_courts(spark.createDataFrame([], SHAPES_SCHEMA)).count() == 0

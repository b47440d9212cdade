"""Column expressions shared by the text operators."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Space and the ASCII controls from tab to carriage return.
WHITE_SPACE = r"\x20\x09-\x0D"


def words(text: Column) -> Column:
    """The runs of characters other than white space, in order.

    A text without any, and a null text, give an empty array.
    """
    trimmed = F.btrim(text, F.lit(" \t\n\v\f\r"))
    return F.when(trimmed != "", F.split(trimmed, f"[{WHITE_SPACE}]+")).otherwise(
        F.array().cast("array<string>"))


def constant_array(values: Sequence[float]) -> Column:
    """A constant array of doubles, folded once while the plan is optimised."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<double>")


def whole_rows(table: DataFrame, *columns: Column) -> DataFrame:
    """Each row as one struct ``row`` beside ``columns``.

    Derived columns can then take any name without meeting one of the table's;
    ``select("row.*")`` gives the table back.
    """
    return table.select(F.struct("*").alias("row"), *columns)

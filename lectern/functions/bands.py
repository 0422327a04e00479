"""Performance bands used by the gradebook report's average rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lectern.functions.text import as_column


def performance_band(c: Column | str) -> Column:
    """``green`` above 0.9, ``yellow`` from 0.8 to 0.9 inclusive, ``red`` below.

    The value is rounded to 12 decimals first so summation order cannot move a
    mean across a band edge. NULL stays NULL.
    """
    x = F.round(as_column(c), 12)
    return (
        F.when(x > 0.9, F.lit("green"))
        .when(x >= 0.8, F.lit("yellow"))
        .when(x < 0.8, F.lit("red"))
    )

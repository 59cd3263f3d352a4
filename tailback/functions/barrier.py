"""Optimizer barrier that prevents repeated evaluation of expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(*columns: Column | str) -> Column:
    """Wrap ``columns`` in a single-row generator to block predicate pushdown.

    Spark pushes a filter below a projection by inlining the projection's expressions, so filtering on
    five parsed fields would parse the text five more times. Generator expressions are not inlined.
    """
    return F.inline(F.array(F.struct(*columns)))

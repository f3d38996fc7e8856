"""Grid geometry expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def grid_distance(x1: Column | str, y1: Column | str,
                  x2: Column | str, y2: Column | str) -> Column:
    """Squared Euclidean distance between two squares, in square indexes
    (not metres), as bigint."""
    dx = _c(x1).cast("long") - _c(x2).cast("long")
    dy = _c(y1).cast("long") - _c(y2).cast("long")
    return dx * dx + dy * dy

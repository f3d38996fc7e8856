"""The grid lookup as a SQL function.

:func:`create_grid_function` gives a session a function that any SQL
statement can call with a longitude and a latitude. A function has no table
to join, so it carries the two axes in its own text: for every bucket of an
axis the intervals that touch it, as in :mod:`cellscope.operators.grid`. An
axis has about the square root of the grid's squares, a thousand or so for a
million, and a call looks into one bucket of each. Uneven and gapped axes
work like even ones.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from cellscope.operators.grid import AxisLookup, Grid


def _index_of(look: AxisLookup, value: str) -> str:
    """SQL for the index of the interval that holds ``value``; null if none
    does, which includes null, NaN and infinite values."""
    found = {row["bucket"]: row["cands"] for row in look.buckets.collect()}
    if not found:
        return "CAST(NULL AS INT)"
    first, last = min(found), max(found)
    buckets = [", ".join(f"struct({c['idx']} AS idx, {c['lo']!r}D AS lo, {c['hi']!r}D AS hi)" for c in found.get(b, []))
               for b in range(first, last + 1)]
    empty = "CAST(array() AS array<struct<idx: int, lo: double, hi: double>>)"
    table = ", ".join(f"array({b})" if b else empty for b in buckets)
    bucket = f"CAST(floor(({value} - {look.origin!r}D) / {look.width!r}D) AS INT) - {first}"
    low = min(c["lo"] for cands in found.values() for c in cands)
    high = max(c["hi"] for cands in found.values() for c in cands)
    return (f"CASE WHEN {value} >= {low!r}D AND {value} <= {high!r}D THEN "
            f"get(filter(get(array({table}), {bucket}), c -> c.lo <= {value} AND {value} <= c.hi), 0).idx END")


def create_grid_function(spark: SparkSession, grid: Grid, name: str = "grid_square") -> str:
    """Create the temporary function ``name(lon, lat)`` and return its name.

    It gives a struct of ``id``, ``xIndex`` and ``yIndex`` of the square that
    holds the point, by the rules of
    :func:`cellscope.operators.grid.assign_squares`; all three are -1 for a
    point outside the grid, in column 0 or row 0, and for a null, NaN or
    infinite coordinate::

        SELECT grid_square(longitude, latitude).id FROM positions
    """
    for axis, look in (("column", grid.lon), ("row", grid.lat)):
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}_{axis}(v DOUBLE) RETURNS INT "
                  f"RETURN {_index_of(look, 'v')}")
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(lon DOUBLE, lat DOUBLE)
        RETURNS STRUCT<id: INT, xIndex: INT, yIndex: INT>
        RETURN get(transform(array(struct({name}_column(lon) AS x, {name}_row(lat) AS y)), p ->
            CASE WHEN p.x >= 1 AND p.y >= 1
                 THEN named_struct('id', CAST({grid.nx} * p.y + p.x + 1 AS INT), 'xIndex', p.x, 'yIndex', p.y)
                 ELSE named_struct('id', -1, 'xIndex', -1, 'yIndex', -1) END), 0)""")
    return name

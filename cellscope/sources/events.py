"""Signalling event tables.

Each procedure (attach, service request, dedicated bearer activation,
tracking-area update) has its own table of attempts, one row per attempt,
keyed by a salted row key ``hbaseNN-<epoch ms>-<sequence>`` where NN is a
salt bucket 01..24. Every value is text as stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellscope.functions.text import salted_key

#: Names of the four event tables, in the order the KPIs list them.
EVENT_TABLES = (
    "attach_events",
    "service_request_events",
    "bearer_events",
    "tau_events",
)

#: Number of salt buckets in the row keys (buckets 01..24).
SALT_BUCKETS = 24

#: Value columns decoded from family ``info``.
VALUE_COLUMNS = ("date_id", "hour_id", "tai", "mme_info", "result", "l_service_req_trigger")

#: Declared schema of an event table. ``l_service_req_trigger`` exists only
#: in the service-request table and reads as null elsewhere.
EVENT_SCHEMA = T.StructType(
    [T.StructField("row_key", T.StringType(), False)]
    + [T.StructField(name, T.StringType(), True) for name in VALUE_COLUMNS]
    + [T.StructField("cell_ts", T.TimestampType(), True)]
)


def table_path(tables_dir: str, name: str) -> str:
    """Location of a Parquet table ``name`` in a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_event_table(spark: SparkSession, path: str) -> DataFrame:
    """One event table with the declared text schema."""
    return spark.read.schema(EVENT_SCHEMA).parquet(path)


def read_event_tables(spark: SparkSession, tables_dir: str,
                      names: tuple[str, ...] | list[str] = EVENT_TABLES) -> dict[str, DataFrame]:
    """The named event tables of a folder, each with the declared schema."""
    return {name: read_event_table(spark, table_path(tables_dir, name)) for name in names}


def union_event_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """All given tables as one DataFrame with a ``table_name`` column."""
    frames = [df.withColumn("table_name", F.lit(name)) for name, df in tables.items()]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


def salted_range_condition(start_ms: int, end_ms: int, buckets: int = SALT_BUCKETS,
                           key: str = "row_key") -> Column:
    """Row keys of instants in ``[start_ms, end_ms)`` in any salt bucket:
    the OR over buckets of ``'hbaseNN-<start>' <= key < 'hbaseNN-<end>'``.

    Strings compare as UTF-8 bytes, as the key-value store orders keys.
    The condition is made of plain comparisons, so Parquet and JDBC
    sources receive it as pushed filters and skip row groups outside the
    ranges (the tables are sorted by key).
    """
    cond = None
    for bucket in range(1, buckets + 1):
        part = (F.col(key) >= F.lit(salted_key(bucket, start_ms))) & \
               (F.col(key) < F.lit(salted_key(bucket, end_ms)))
        cond = part if cond is None else cond | part
    return cond


def salted_range_scan(events: DataFrame, start_ms: int, end_ms: int,
                      buckets: int = SALT_BUCKETS) -> DataFrame:
    """Rows whose salted key falls in the time range in any of the buckets;
    all columns unchanged."""
    return events.where(salted_range_condition(start_ms, end_ms, buckets))


#: Schema of key-value cells as a store exports them.
CELL_SCHEMA = T.StructType([
    T.StructField("row_key", T.StringType(), False),
    T.StructField("family", T.StringType(), False),
    T.StructField("qualifier", T.StringType(), False),
    T.StructField("value", T.BinaryType(), True),
])


def cells_to_rows(cells: DataFrame, family: str = "info",
                  qualifiers: tuple[str, ...] = VALUE_COLUMNS) -> DataFrame:
    """Decode key-value cells into one wide text row per row key.

    Only cells of ``family`` whose qualifier is listed are kept; each
    listed qualifier becomes a UTF-8 decoded column, null when the row has
    no such cell. A pivot with fixed values is one hash aggregation keyed
    by row key, with map-side partial aggregation.
    """
    kept = cells.where((F.col("family") == family) & F.col("qualifier").isin(list(qualifiers)))
    wide = (kept.groupBy("row_key")
            .pivot("qualifier", list(qualifiers))
            .agg(F.first(F.decode(F.col("value"), "UTF-8"), ignorenulls=True)))
    return wide.select("row_key", *[F.col(q).cast("string").alias(q) for q in qualifiers])

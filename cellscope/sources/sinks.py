"""Writers for the result tables.

Relational targets are written over JDBC in batches; file targets are
Parquet folders. Writes that must be repeatable (hourly backfills, daily
coverage) overwrite only the partitions they produce, so a rerun replaces
its hours or days and a failed run leaves the previous data in place
(Spark moves a partition's files only when the job commits).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellscope.session import scratch_path

#: Rows per JDBC insert batch.
JDBC_BATCH_SIZE = 1000


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
               properties: dict[str, str] | None = None, batch_size: int = JDBC_BATCH_SIZE) -> None:
    """Write rows to a database table. ``append`` adds rows (running the
    same hour twice adds them twice); ``overwrite`` replaces the table."""
    writer = (df.write.format("jdbc").mode(mode)
              .option("url", url).option("dbtable", table)
              .option("batchsize", str(batch_size)))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Write ``df`` partitioned by ``partition_cols``, replacing exactly the
    partitions present in ``df`` and keeping all others.

    Rows of a partition are brought together first, so that not every task
    writes a small file to every partition; large partitions are split again.
    """
    (df.hint("rebalance", *partition_cols).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols)
     .parquet(path))


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType,
                     columns: list[str]) -> DataFrame:
    """Read a partitioned table back with its declared schema (partition
    values keep their text form) and its columns in order."""
    return spark.read.schema(schema).parquet(path).select(*columns)


def merge_by_key(spark: SparkSession, path: str, updates: DataFrame, schema: T.StructType,
                 key_cols: list[str], partition_cols: list[str]) -> None:
    """Upsert ``updates`` into the partitioned table at ``path``.

    Within every partition the updates touch, an update replaces the stored
    row with the same key or is added; stored rows of other keys stay, and
    untouched partitions are not rewritten. The merged partitions are first
    staged in a new table (so the target is never read while it is being
    replaced), then swapped in with a dynamic partition overwrite. Merging
    the same updates twice leaves the table unchanged. The updates are computed
    once and kept in a table of their own, as three steps read them.
    """
    columns = [f.name for f in schema.fields]
    pending = scratch_path(spark, "merge-updates")
    updates.select(*columns).write.parquet(pending)
    updates = spark.read.schema(schema).parquet(pending)
    current = read_partitioned(spark, path, schema, columns)
    touched = updates.select(*partition_cols).distinct()
    stored = current.join(touched, partition_cols, "left_semi")
    kept = stored.join(updates.select(*key_cols), key_cols, "left_anti")
    merged = kept.unionByName(updates)
    staging = scratch_path(spark, "merge-staging")
    merged.write.mode("errorifexists").partitionBy(*partition_cols).parquet(staging)
    staged = read_partitioned(spark, staging, schema, columns)
    overwrite_partitions(staged, path, partition_cols)


def write_single_csv(df: DataFrame, path: str) -> None:
    """Replace the CSV at ``path`` (a folder holding one part file) with a
    header line and the rows of ``df``. Only the write itself runs in one task; the
    inputs written this way are bounded summaries, not fact tables."""
    df.repartition(1).write.mode("overwrite").option("header", True).csv(path)


def table_row_counts(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """``(table_name, location, rows)`` of written Parquet tables."""
    frames = [spark.read.parquet(loc).agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(name).alias("table_name"), F.lit(loc).alias("location"), "rows")
              for name, loc in tables.items()]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out

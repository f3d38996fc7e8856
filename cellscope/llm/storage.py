"""Shared-storage tables between steps, and size-checked broadcasts."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.session import scratch_path

#: Tables of ids up to so many rows are broadcast (tens of MB); larger ones are shuffled.
BROADCAST_ROWS = 2_000_000
#: Members compared with one copy of the text that they share as partner.
MEMBERS_PER_COPY = 512
#: Bytes of rows that a Python task gets at once within :func:`small_batches`.
BATCH_BYTES = 4 << 20


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a table to shared storage and read it back. This cuts its lineage, and a lost executor
    costs only the tasks it ran."""
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Let Python tasks that run within this block get their rows in batches of about :data:`BATCH_BYTES`.

    Spark's own limit is 64 MB a batch, of which an executor holds several copies for
    every running task. A limit that the session already sets stays as it is.
    """
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(setting, None) is not None:
        yield
        return
    spark.conf.set(setting, BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(setting)


#: What to call to empty the caches that modules keep in a worker between their own tasks.
CACHES: list[Callable[[], None]] = []


def free_memory(caches: bool = True) -> None:
    """Give memory that a finished task no longer uses back to the system.

    Spark keeps Python workers for later tasks, and allocators keep what was
    freed, so without this an executor's workers grow from task to task.
    ``caches`` also empties those of earlier operations.
    """
    for clear in CACHES if caches else ():
        clear()
    pa.default_memory_pool().release_unused()
    with suppress(OSError, AttributeError):  # only the GNU C library can do this, and only it has to
        ctypes.CDLL("libc.so.6").malloc_trim(0)


def small_or_shuffled(rows: DataFrame) -> DataFrame:
    """Mark a stored table for broadcast if its row count allows that; else leave it to a shuffled join."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def copies_for(count: str) -> Column:
    """How many copies of a shared partner's row serve ``count`` members, so that no task gets them all."""
    return F.ceil(F.col(count) / MEMBERS_PER_COPY).cast("int")


def sum_counts(partials: DataFrame, size: int) -> np.ndarray:
    """Sum ``(at, n)`` rows of all tasks into one array of fixed ``size``."""
    total = np.zeros(size, np.int64)
    for row in partials.groupBy("at").agg(F.sum("n").alias("n")).collect():  # at most `size` rows
        total[row["at"]] = row["n"]
    return total


def sample_share(id_col: str, rows: int, wanted: int) -> Column:
    """A stable pick of about ``wanted`` of ``rows`` rows by their id."""
    return F.pmod(F.xxhash64(F.col(id_col), F.lit("sample")), F.lit(max(rows, 1))) < wanted


def without(docs: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """``docs`` without the rows whose id is in ``ids``. The texts aren't shuffled while the ids are few."""
    gone = stored(docs.sparkSession, ids.select(F.col(id_col)).distinct(), "dropped-ids")
    return docs.join(small_or_shuffled(gone), id_col, "left_anti")

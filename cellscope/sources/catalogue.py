"""Grid definition and cell-site catalogue inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellscope.operators.grid import GRID_COLUMNS

#: A grid table as read from CSV without type inference: all text.
GRID_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in GRID_COLUMNS])

#: Columns of the site catalogue the coverage jobs read.
SITE_COLUMNS = ("id", "ecgi", "pci", "earfcn", "longitude", "latitude")

#: Declared schema of the site catalogue.
SITE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("ecgi", T.StringType(), False),
    T.StructField("cell_name", T.StringType(), True),
    T.StructField("pci", T.IntegerType(), True),
    T.StructField("earfcn", T.IntegerType(), True),
    T.StructField("longitude", T.StringType(), True),
    T.StructField("latitude", T.StringType(), True),
    T.StructField("updated_at", T.TimestampType(), True),
])


def read_grid_csv(spark: SparkSession, path: str) -> DataFrame:
    """The grid from a CSV file with a header line; columns are found by their
    names, in any order and among others, and every value stays text."""
    return spark.read.option("header", True).csv(path).select(*GRID_COLUMNS)


def read_grid_table(spark: SparkSession, path: str) -> DataFrame:
    """The grid from a Parquet table of text columns."""
    return spark.read.schema(GRID_SCHEMA).parquet(path)


def read_site_table(spark: SparkSession, path: str) -> DataFrame:
    """The site catalogue from a Parquet export."""
    return spark.read.schema(SITE_SCHEMA).parquet(path)


def read_sites_jdbc(spark: SparkSession, url: str, table: str,
                    column: str = "id", lower_bound: int = 1, upper_bound: int = 200_000,
                    num_partitions: int = 100, properties: dict[str, str] | None = None) -> DataFrame:
    """The site catalogue from a relational database, read in
    ``num_partitions`` parallel slices of ``column``.

    The bounds only set the slice stride: rows below or above them land in
    the first or last slice, so no row is lost or repeated. Connection
    details (user, password, driver, fetch size) are passed in
    ``properties``.
    """
    reader = (spark.read.format("jdbc")
              .option("url", url).option("dbtable", table)
              .option("partitionColumn", column)
              .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
              .option("numPartitions", str(num_partitions)))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load().select(*SITE_COLUMNS)


def catalogue_columns(sites: DataFrame) -> DataFrame:
    """The columns the coverage jobs read, in catalogue order."""
    return sites.select(*[F.col(c) for c in SITE_COLUMNS])

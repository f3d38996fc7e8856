"""Measurement-report lines.

A line is ``|``-delimited text with at least 36 fields, ``NIL`` for a
missing value. One line holds a serving cell and one neighbour it heard;
a report with several neighbours has several lines with the same report
id. Parsing is a projection of built-in expressions (split, index, trim,
cast), so it runs inside generated code and the validation predicate can
be combined with later filters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellscope.functions.numbers import decimal_text_ok, parse_number

#: Declared schema of a table of raw lines.
LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("value", T.StringType(), False),
])

#: Fewest fields a usable line has.
MIN_FIELDS = 36

#: Positions (0-based) of the fields the coverage jobs read: text fields
#: kept as written, and measurements read as numbers.
TEXT_FIELDS = {"ecgi": 5, "reportid": 6, "LteScEarfcn": 16, "LteScPci": 17,
               "LteNcEarfcn": 18, "LteNcPci": 19}
NUMBER_FIELDS = {"LteScRSRP": 8, "LteNcRSRP": 9, "LteScRSRQ": 10, "LteNcRSRQ": 11,
                 "UELongitude": 34, "UELatitude": 35}
#: Position of the local measurement time ``yyyy-MM-dd HH:mm:ss.SSS``.
TIME_FIELD = 0

#: Output columns of parsed lines, in order.
PARSED_COLUMNS = ("file_name", "line_no", "ecgi", "reportid", "LteScRSRP", "LteNcRSRP",
                  "LteScRSRQ", "LteNcRSRQ", "LteScEarfcn", "LteScPci", "LteNcEarfcn",
                  "LteNcPci", "UELongitude", "UELatitude")

REJECT_SHORT = "short"
REJECT_BAD_NUMBER = "bad_number"


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table of raw lines (file name, line number, text)."""
    return spark.read.schema(LINE_SCHEMA).parquet(path)


def read_line_files(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Raw report files (one or more paths or globs, e.g. one per day) as
    lines. The file name comes from the scan's metadata; text sources carry
    no line numbers, so ``line_no`` is null."""
    lines = spark.read.text(paths)
    return lines.select(F.col("_metadata.file_name").alias("file_name"),
                        F.lit(None).cast("long").alias("line_no"), "value")


def day_files(folder: str, days: list[str] | None = None) -> list[str]:
    """Where the report files of the given days (``yyyyMMdd``) are in
    ``folder``: a pattern per day, for files or subfolders whose names begin
    with it; everything in the folder without ``days``."""
    return [f"{folder.rstrip('/')}/{day}*" for day in (days or [""])]


def _fields(value: str = "value") -> Column:
    return F.split(F.col(value), r"\|", -1)


def with_fields(lines: DataFrame) -> DataFrame:
    """Split each line once into ``_f`` (all fields, trailing empty ones
    kept) and flag its usability in ``_reason`` (null when usable).

    The split runs inside a one-element generator: without that barrier
    the optimizer would inline the split into each of the twenty-odd field
    references and the expression would grow past the code generator's
    limits, which makes parsing several times slower.
    """
    split = lines.select("*", F.explode(F.array(_fields())).alias("_f"))
    numbers = F.struct(*[parse_number(F.get(F.col("_f"), pos)).alias(name)
                         for name, pos in NUMBER_FIELDS.items()])
    split = split.select("*", F.explode(F.array(numbers)).alias("_n"))
    numbers_ok = None
    for name, pos in NUMBER_FIELDS.items():
        ok = decimal_text_ok(F.get(F.col("_f"), pos), F.col("_n")[name])
        numbers_ok = ok if numbers_ok is None else numbers_ok & ok
    reason = (F.when(F.size("_f") < MIN_FIELDS, F.lit(REJECT_SHORT))
              .when(~numbers_ok, F.lit(REJECT_BAD_NUMBER)))
    return split.withColumn("_reason", reason)


def _typed(split: DataFrame, keep_time: bool) -> DataFrame:
    cols = [F.col("file_name"), F.col("line_no")]
    for name in PARSED_COLUMNS[2:]:
        if name in TEXT_FIELDS:
            cols.append(F.get(F.col("_f"), TEXT_FIELDS[name]).alias(name))
        else:
            cols.append(F.col("_n")[name].alias(name))
    if keep_time:
        cols.append(F.get(F.col("_f"), TIME_FIELD).alias("measured_at"))
    return split.select(*cols)


def parse_lines(lines: DataFrame, keep_time: bool = False) -> DataFrame:
    """Usable lines with the twelve fields typed; repeated lines stay
    repeated. ``keep_time`` adds the raw measurement time ``measured_at``."""
    split = with_fields(lines)
    return _typed(split.where(F.col("_reason").isNull()), keep_time)


def reject_lines(lines: DataFrame) -> DataFrame:
    """The unusable lines with the reason: ``short`` (fewer than 36 fields,
    blank lines included) or ``bad_number`` (a measurement or coordinate
    that is not a finite number, headers included)."""
    split = with_fields(lines)
    return split.where(F.col("_reason").isNotNull()).select(
        "file_name", "line_no", F.col("_reason").alias("reason"), "value")


def known_id_lines(parsed: DataFrame) -> DataFrame:
    """Parsed lines whose serving cell id and report id are not ``NIL``."""
    return parsed.where((F.col("ecgi") != F.lit("NIL")) & (F.col("reportid") != F.lit("NIL")))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Each distinct (file name, line number, text) once: removes files
    delivered twice. Rows differing anywhere, even in spaces, stay."""
    return lines.select("file_name", "line_no", "value").distinct()


def file_day(file_name: Column | str = "file_name") -> Column:
    """Collection day of a report file: the first 8 characters of its name
    (``yyyyMMdd``)."""
    return F.substring(F.col(file_name) if isinstance(file_name, str) else file_name, 1, 8)

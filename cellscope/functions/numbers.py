"""Numbers in measurement text, and exact rounding of means.

Measurement values arrive as text. A value is usable when, trimmed of
spaces, it is a plain decimal number (optionally with an exponent) whose
double is finite; ``NIL``, ``NaN``, ``Infinity`` and header words are not.

Means are reported to one decimal with halves rounded away from zero. A
mean of doubles rounded with ``round(x, 1)`` can land on the wrong side of
an exact half, so means are computed from integer sums instead:
:func:`sum_readings` adds whole thousandths and, apart from them, what a
reading has below a thousandth, in billionths. The result is exact for
readings with up to nine decimals. A reading of a million or more, which no
handset measures but text may hold, is added as a double, so that one such
line neither fails a job nor disturbs the other readings' sum.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A plain decimal number: optional sign, digits with an optional fraction
#: (or a bare fraction), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

#: Billionths in a thousandth, and the size from which readings are summed as doubles.
BILLIONTHS = 1_000_000
LARGE_READING = 1_000_000.0


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _trimmed(col: Column | str) -> Column:
    return F.trim(_c(col))


def parse_number(col: Column | str) -> Column:
    """Trim spaces and read the text as a double; null when unreadable."""
    return _trimmed(col).try_cast("double")


def is_finite_decimal(col: Column | str) -> Column:
    """True when the trimmed text is a decimal number with a finite double
    value; false (never null) otherwise."""
    text = _trimmed(col)
    value = text.try_cast("double")
    ok = text.rlike(DECIMAL_PATTERN) & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))
    return F.coalesce(ok, F.lit(False))


def decimal_text_ok(text: Column, value: Column) -> Column:
    """Same test as :func:`is_finite_decimal` for text whose double
    ``value`` is already parsed: the trimmed text uses only digits, signs,
    a point and exponent letters, and its double is finite. (Within those
    characters, text the number parser accepts is exactly a decimal
    number.) Cheaper than a regular expression on hot paths."""
    chars_ok = F.translate(F.trim(text), "0123456789+-.eE", "") == F.lit("")
    ok = chars_ok & value.isNotNull() & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))
    return F.coalesce(ok, F.lit(False))


def sum_readings(value: Column | str) -> Column:
    """Aggregate: the exact sum of double readings, as a struct of whole
    thousandths, billionths below them, and a double of very large readings.

    Take means with :func:`mean_tenths` or :func:`exact_mean`; add sums up with
    :func:`merge_sums`.
    """
    reading = _c(value)
    usual = F.abs(reading) < F.lit(LARGE_READING)
    billionths = F.when(usual, F.rint(reading * F.lit(1e9)).cast("long"))
    thousandths = F.when(usual, F.rint(reading * F.lit(1000.0)).cast("long"))
    return F.struct(F.sum(thousandths).alias("thousandths"),
                    F.sum(billionths - thousandths * F.lit(BILLIONTHS)).alias("billionths"),
                    F.sum(F.when(~usual, reading)).alias("large"))


def merge_sums(total: str, where: Column | None = None) -> Column:
    """Aggregate: the sum of sums, of the rows that meet ``where`` if given."""
    def part(name: str) -> Column:
        field = F.col(total)[name]
        return F.sum(field if where is None else F.when(where, field)).alias(name)

    return F.struct(part("thousandths"), part("billionths"), part("large"))


def _whole(total: str) -> str:
    """Thousandths of a sum, rounded down, as a SQL expression."""
    return (f"(coalesce({total}.thousandths, 0) + "
            f"CAST(floor(coalesce({total}.billionths, 0) / {BILLIONTHS}) AS BIGINT))")


def _below(total: str) -> str:
    """What a sum has above :func:`_whole`, in billionths."""
    return f"pmod(coalesce({total}.billionths, 0), {BILLIONTHS})"


def exact_mean(total: str, count: str) -> Column:
    """The unrounded mean of ``count`` readings with the sum ``total``."""
    return F.expr(f"""(CAST({_whole(total)} AS DOUBLE) + {_below(total)} / {float(BILLIONTHS)}D) / ({count} * 1000.0D)
                      + coalesce({total}.large, 0D) / {count}""")


def mean_below(total: str, count: str, threshold: float) -> Column:
    """Whether the mean is below ``threshold`` (given to the thousandth),
    decided on integers unless very large readings take part."""
    limit = int(round(threshold * 1000))
    return F.expr(f"CASE WHEN {total}.large IS NULL THEN {_whole(total)} < {count} * {limit}L "
                  f"ELSE false END") | (F.col(total)["large"].isNotNull() & (exact_mean(total, count) < threshold))


def mean_tenths(total: str, count: str) -> Column:
    """The mean in tenths, rounded to a whole number with halves away from
    zero, as a double; kept so that weighted means reuse the rounded value."""
    whole, below = _whole(total), _below(total)
    # The sum's size in thousandths, rounded down, and whether half a thousandth or more is left.
    size = f"IF({whole} >= 0, {whole}, -{whole} - IF({below} > 0, 1, 0))"
    half = f"IF(IF({whole} >= 0, {below}, pmod(-{below}, {BILLIONTHS})) >= {BILLIONTHS // 2}, 1, 0)"
    exact = f"IF({whole} >= 0, 1, -1) * ((2 * {size} + {half} + 100 * {count}) div (200 * {count}))"
    large = exact_mean(total, count) * F.lit(10.0)
    return F.when(F.col(total)["large"].isNull(), F.expr(exact).cast("double")) \
        .otherwise(F.round(large))


def rounded_ratio(num_tenths: str, den: str) -> Column:
    """``num_tenths / den`` in tenths rounded to one decimal with halves away
    from zero; used for weighted means of already rounded values. The
    numerator is a double holding a whole number, for which the division is
    exact enough to never cross a half."""
    shifted = f"((2 * abs({num_tenths}) + {den}) / (2 * {den}))"
    return F.expr(f"sign({num_tenths}) * ({shifted} - {shifted} % 1)") / F.lit(10.0)

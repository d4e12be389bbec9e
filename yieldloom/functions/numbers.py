"""Numeric parsing, conversion and rounding. Invalid input returns null instead of raising an error."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType

from yieldloom.schemas import HIGH_PRECISION_AMOUNT, INTEGER_AMOUNT

NUMBER_PATTERN = r"\A\s*+[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
# Fast path for the common case: a match is known to be finite and positive without a cast.
PLAIN_POSITIVE_PATTERN = r"\A[1-9]\d{0,300}+(?:\.\d++)?\z"
UP_TO_38_DIGITS_PATTERN = r"\A[0-9]{1,38}\z"


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and positive or negative infinity with null in a double column."""
    value = F.col(value) if isinstance(value, str) else value
    # Spark orders NaN above infinity, so one comparison rules out all three.
    return F.when(F.abs(value) < math.inf, value)


def is_positive(column_name: str) -> Column:
    """Check whether a double column is finite and positive. Supports Parquet predicate pushdown."""
    return (F.col(column_name) > 0) & (F.col(column_name) < math.inf)


def parse_double(text: Column) -> Column:
    """Parse ``text`` as a finite double, allowing a sign, fraction, exponent and surrounding whitespace."""
    value = text.try_cast("double")
    return F.when(
        text.rlike(PLAIN_POSITIVE_PATTERN)
        | (text.rlike(NUMBER_PATTERN) & (F.abs(value) < math.inf)),
        value,
    )


def is_positive_text(text: Column) -> Column:
    """Check whether ``text`` represents a finite positive number."""
    return text.rlike(PLAIN_POSITIVE_PATTERN) | (parse_double(text) > 0)


def parse_int(text: Column) -> Column:
    """Parse ``text`` as a 32-bit integer. Return null if the value is fractional or out of range."""
    value = text.try_cast("double")
    return F.when(
        text.rlike(NUMBER_PATTERN) & (F.rint(value) == value), value.try_cast("int")
    )


def parse_rounded(text: Column, data_type: DecimalType | IntegerType) -> Column:
    """Parse ``text`` as ``data_type``, rounding half up. Return null on overflow."""
    if isinstance(data_type, IntegerType):
        return parse_rounded(text, DecimalType(10, 0)).try_cast(data_type)
    # Handle inputs like 1e-999999999 as doubles, because rescaling them as decimals takes minutes.
    magnitude = F.abs(text.try_cast("double"))
    fallback = F.when(
        text.rlike(NUMBER_PATTERN),
        F.when(magnitude == 0, "0").when(magnitude < math.inf, text),
    )
    return (
        F.when(text.rlike(PLAIN_POSITIVE_PATTERN), text)
        .otherwise(fallback)
        .try_cast(data_type)
    )


def parse_digits(text: Column) -> Column:
    """Parse a string of 1 to 38 ASCII digits without losing precision."""
    return F.when(text.rlike(UP_TO_38_DIGITS_PATTERN), text.try_cast(INTEGER_AMOUNT))


def lenient_decimal(text: Column) -> Column:
    """Parse a formatted number such as ``' 1,234.5% '``. Commas and percent signs are stripped without rescaling."""
    return parse_rounded(
        F.regexp_replace(F.translate(text, ",%", ""), r"(?U)\s", " "),
        HIGH_PRECISION_AMOUNT,
    )


def shortest_decimal(value: Column) -> Column:
    """Convert a double to its shortest round-trip decimal, so 0.1 stays 0.1. Return null if non-finite or too large.

    Spark's cast does this except above 2^53, where Java 17 prints more digits than necessary. In that
    range, use the coarsest rounding of the exact value that still round-trips to the same double.
    """
    remainder = value % 1024
    exact = ((value - remainder) / 1024).cast("long").cast(
        "decimal(19,0)"
    ) * 1024 + remainder.cast("int")
    rounding_units = F.lit([100_000, 10_000, 1_000, 100, 10, 1])
    candidates = F.transform(rounding_units, lambda unit: F.bround(exact / unit) * unit)
    coarsest = F.get(
        F.filter(candidates, lambda rounded: rounded.cast("double") == value), 0
    )
    magnitude = F.abs(value)
    return F.when(magnitude < 2.0**53, value.try_cast(HIGH_PRECISION_AMOUNT)).when(
        magnitude < 1e20, coarsest.try_cast(HIGH_PRECISION_AMOUNT)
    )


def round_to_cents(value: Column | str) -> Column:
    """Round the exact binary value to two decimal places with ties to even, so 2.675 becomes 2.67.

    Spark's ``round`` and ``bround`` both use the shortest string representation and would return 2.68.
    """
    return F.call_function("format_number", finite_or_null(value), F.lit("0.00")).cast(
        "double"
    )

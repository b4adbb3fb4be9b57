"""Numeric parsing and formatting. Invalid input returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    count,
    greatest,
    left,
    length,
    lit,
    regexp_replace,
    repeat,
    rpad,
    substr,
    substring,
    substring_index,
    try_divide,
    when,
)


def digits_to_int(text: Column) -> Column:
    """Parse a digit-only string as an int. Returns null on overflow."""
    return when(text.rlike(r"\A[0-9]+\z"), text.try_cast("int"))


def typed_number(text: Column) -> Column:
    """Parse a user-entered number as a double: digits with an optional fractional part and surrounding spaces."""
    return when(text.rlike(r"\A *[0-9]+(\.[0-9]+)? *\z"), text.try_cast("double"))


def birth_year_text(birth_date: Column) -> Column:
    """Extract the first four characters of a birth date. A one-character placeholder, such as a dash, returns null."""
    return when(length(birth_date) > 1, substring(birth_date, 1, 4))


def age_in_year(birth_date: Column, year: int) -> Column:
    """Compute the age reached in ``year``, ignoring month and day."""
    return lit(year) - digits_to_int(birth_year_text(birth_date))


def plain_decimal(number: Column) -> Column:
    """Format a double as the shortest round-trip string, with a fractional part and no scientific notation."""
    text = number.cast("string")
    digits = regexp_replace(text, r"^-|\.|0?E.*", "")
    exponent = substring_index(text, "E", -1).cast("int")
    padded = rpad(digits, greatest(length(digits), exponent + 2), "0")
    large_decimal = concat_ws(
        ".", left(padded, exponent + 1), substr(padded, exponent + 2)
    )
    small_decimal = concat(lit("0."), repeat(lit("0"), -exponent - 1), digits)
    sign = when(number < 0, "-").otherwise("")
    fixed_point = concat(
        sign, when(exponent > 0, large_decimal).otherwise(small_decimal)
    )
    return when(text.contains("E"), fixed_point).otherwise(text)


def exact_mean(value: Column, decimals: int = 3) -> Column:
    """Return an aggregate expression for the mean of values rounded to ``decimals`` places.

    Values are scaled to whole numbers, which sum exactly in any order. The result is therefore deterministic
    regardless of partitioning, and safe to rank by.
    """
    scale = 10**decimals
    return try_divide(F.sum(F.round(value * scale)), count(value) * scale)

"""Column expressions for handling missing values and parsing numbers from manually entered text."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    isnan,
    lit,
    nanvl,
    regexp_extract,
    when,
)

from sievemill.functions.literals import sql_double
from sievemill.functions.names import quote_identifier

# A decimal number: optional sign, digits with an optional decimal point, optional exponent.
DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def is_missing(value: Column) -> Column:
    """Return true for null and NaN. Infinity does not count as missing."""
    return value.isNull() | isnan(value)


def nan_to_null(value: Column) -> Column:
    """Cast to double, replacing NaN with null."""
    return nanvl(value.cast("double"), lit(None))


def finite(value: Column) -> Column:
    """Cast to double, replacing NaN and infinity with null. Relies on Spark ordering NaN above infinity."""
    number = value.cast("double")
    return when(F.abs(number) < math.inf, number)


def fill_non_finite(col_name: str, fill_value: float | None) -> Column:
    """Cast the named column to double, replacing null, NaN and infinity with `fill_value`."""
    cast_sql = f"CAST({quote_identifier(col_name)} AS DOUBLE)"
    return expr(
        f"coalesce(IF(abs({cast_sql}) < double('inf'), {cast_sql}, NULL), {sql_double(fill_value)})"
    )


def zero_if_tiny(value: Column, tolerance: float = 1e-7) -> Column:
    """Replace values whose magnitude is below `tolerance` with zero, to suppress rounding error."""
    return when(F.abs(value) < tolerance, 0.0).otherwise(value)


def is_decimal(text: Column) -> Column:
    """Return true if the entire untrimmed text is a decimal number. A cast would also accept ' 2' and '1.5d'."""
    return text.rlike(rf"\A{DECIMAL}\z")


def is_integer(text: Column) -> Column:
    """Return true if the text is digits with an optional sign and fits in 64 bits."""
    return text.rlike(r"\A[+-]?[0-9]++\z") & text.try_cast("bigint").isNotNull()


def decimal_or_null(text: Column) -> Column:
    """Parse a decimal number as a double. Return null for any other text."""
    return when(is_decimal(text), text.cast("double"))


def double_or_null(text: Column) -> Column:
    """Parse a decimal number or a case-insensitive nan, inf or -inf as a double. Return null for any other text."""
    return when(text.rlike(rf"\A(?:{DECIMAL}|(?i:nan|-?inf))\z"), text.cast("double"))


def leading_number(text: Column) -> Column:
    """Parse the longest numeric prefix after any leading spaces, defaulting to 0. Return null for empty text."""
    prefix = regexp_extract(text, rf"\A *+({DECIMAL})", 1)
    return when(text != "", coalesce(prefix.try_cast("double"), lit(0.0)))

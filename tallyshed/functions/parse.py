"""Strict string parsers. Malformed input returns null regardless of ANSI mode.

Spark's built-in casts are too permissive for ingestion: they accept `1d`, `NaN` and `0x1p3` as
doubles and `yes` as true. Each parser therefore validates the format first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    lower,
    regexp_extract,
    replace,
    substring_index,
    when,
)

_INTEGER_PATTERN = r"[+-]?[0-9]++"
_FLOAT_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_MONTH_DAY_YEAR_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"


def integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a bigint, ignoring surrounding whitespace."""
    return _match_or_null(text, _INTEGER_PATTERN).try_cast("bigint")


def real(text: Column) -> Column:
    """Parse decimal or scientific notation as a double, ignoring surrounding whitespace."""
    return _match_or_null(text, _FLOAT_PATTERN).try_cast("double")


def whole_number(text: Column, as_real: Column | None = None) -> Column:
    """Parse an integral value, such as `5`, `5.0` or `5e2`, as an exact bigint.

    Pass `as_real` to reuse an existing `real(text)` column.
    """
    number = real(text) if as_real is None else as_real
    # Doubles lose precision beyond 2**53, so reparse those rare values as decimals.
    as_decimal = _match_or_null(text, _FLOAT_PATTERN).try_cast("decimal(38,18)")
    from_double = when(number % 1 == 0, number.cast("bigint"))
    from_decimal = when(as_decimal % 1 == 0, as_decimal.try_cast("bigint"))
    return when(F.abs(number) < 2**53, from_double).when(
        number.isNotNull(), from_decimal
    )


def us_date(text: Column) -> Column:
    """Parse a valid calendar date in M/d/yyyy format, with optional zero padding."""
    month_day = replace(substring_index(text, "/", 2), lit("/"), lit("-"))
    iso_date = concat_ws("-", substring_index(text, "/", -1), month_day)
    return when(text.rlike(_MONTH_DAY_YEAR_PATTERN), iso_date).try_cast("date")


def true_in_any_case(text: Column) -> Column:
    """Return true for `true` (case-insensitive), else false, including for `yes`, `1` and null."""
    return lower(text).eqNullSafe("true")


def exactly_true(text: Column) -> Column:
    """Return true for `True` (case-sensitive), else false, including for null."""
    return text.eqNullSafe("True")


def switch(text: Column, as_real: Column | None = None) -> Column:
    """Parse a boolean from `true` or `false` (case-insensitive) or a number (nonzero is true)."""
    number = real(text) if as_real is None else as_real
    lowered = lower(text)
    return coalesce(
        number != 0, when(lowered == "true", True).when(lowered == "false", False)
    )


def _match_or_null(text: Column, pattern: str) -> Column:
    """Return the stripped text if it matches, else null. Tries the common unpadded case first."""
    padded_pattern = rf"(?U)\A\s*+({pattern})\s*+\z"
    exact_match = when(text.rlike(rf"\A{pattern}\z"), text)
    return exact_match.when(
        text.rlike(padded_pattern), regexp_extract(text, padded_pattern, 1)
    )

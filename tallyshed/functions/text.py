"""Column expressions for stripping, splitting and normalising text."""

import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    btrim,
    concat,
    get,
    lit,
    lower,
    nullif,
    pandas_udf,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    trim,
    when,
)

# All whitespace code points; the highest is the ideographic space, U+3000.
WHITESPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())

# Matches a line up to its next "::" without backtracking.
_UP_TO_SEPARATOR_PATTERN = r"(?:[^:\n]++|:(?!:))*+"
_KEY_PATTERN = rf"(?md)^({_UP_TO_SEPARATOR_PATTERN})::"
# Whitespace is only captured between words, so the extracted value is already stripped.
_VALUE_PATTERN = (
    rf"(?mdU)^{_UP_TO_SEPARATOR_PATTERN}::[^\S\n]*+((?:[^\S\n]*+(?:[^:\s]++|:(?!:)))*+)"
)


def strip(text: Column) -> Column:
    """Strip all leading and trailing whitespace; Spark's `trim` only removes plain spaces."""
    return btrim(text, lit(WHITESPACE))


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null. "0" and " " are preserved."""
    return nullif(text, lit(""))


def split_fields(line: Column, separator: str) -> Column:
    """Strip a line and split it on a literal separator. Individual fields are not stripped."""
    return split(strip(line), re.escape(separator))


def block_keys(block: Column) -> Column:
    """Extract the keys of a block's `key::value` lines in order, ignoring other lines."""
    return regexp_extract_all(block, lit(_KEY_PATTERN), 1)


def block_values(block: Column) -> Column:
    """Extract the values aligned with `block_keys`, truncated at any second `::` and stripped."""
    return regexp_extract_all(block, lit(_VALUE_PATTERN), 1)


def lookup_value(key: str | Column, keys: Column, values: Column) -> Column:
    """Return the value for a key's first occurrence, or null if the key or value is missing."""
    return get(values, (array_position(keys, key) - 1).cast("int"))


def _csv_field_pattern(delimiter: str) -> str:
    return rf'(?:"(?:[^"]++|"")*+"?+)?+[^{re.escape(delimiter)}\r\n]*+'


def split_csv_records(text: Column, delimiter: str = ",") -> Column:
    """Split CSV text into records, preserving quoted line breaks. Blank lines yield ""."""
    field_pattern = _csv_field_pattern(delimiter)
    record_pattern = rf"({field_pattern}(?:{re.escape(delimiter)}{field_pattern})*+)(?:\r\n|\r|\n|\z)"
    return regexp_extract_all(text, lit(record_pattern), 1)


def split_csv_fields(record: Column, delimiter: str = ",") -> Column:
    """Split a CSV record into fields, unquoted but not stripped.

    Unlike `from_csv` this needs no schema, so records can have any number of fields and an empty
    field stays distinct from a missing one.
    """

    def unquote(field: Column) -> Column:
        inner = regexp_replace(field, r'\A"((?:[^"]++|"")*+)"?', "$1")
        unescaped = replace(inner, lit('""'), lit('"'))
        return when(field.startswith('"'), unescaped).otherwise(field)

    pattern = f"{re.escape(delimiter)}({_csv_field_pattern(delimiter)})"
    quoted_fields = regexp_extract_all(concat(lit(delimiter), record), lit(pattern), 1)
    plain_fields = split(record, re.escape(delimiter))
    return when(record.contains('"'), transform(quoted_fields, unquote)).otherwise(
        plain_fields
    )


def fold(text: Column) -> Column:
    """Normalise text for comparison: apply Unicode NFC, lowercase, then collapse and trim spaces.

    Spark has no built-in Unicode normalisation, so that step uses an Arrow-batched pandas UDF.
    """

    @pandas_udf("string")
    def to_nfc(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFC")

    return trim(regexp_replace(lower(to_nfc(text)), " {2,}", " "))

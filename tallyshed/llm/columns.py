"""Column expressions shared by the operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    shiftrightunsigned,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

# A word is a maximal run of characters other than ASCII whitespace.
ASCII_WHITESPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(col_name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return coalesce(col_name, lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def words(text: Column) -> Column:
    """Split a text into an array of words, preserving their order."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def deterministic_rand(seed: int, *key_cols: Column | str) -> Column:
    """Return a seeded hash from 0 to 2**63 - 1. Unlike `rand`, it is stable across task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *key_cols), 1)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it inside a lambda."""
    return transform(array(value), lambda x: body(x))[0]


def pack_row(df: DataFrame, *working_cols: Column | str) -> DataFrame:
    """Pack all columns into a `row` struct so they cannot collide with the added working columns."""
    return df.select(struct("*").alias("row"), *working_cols)


def unpack_row(df: DataFrame, *added_cols: str) -> DataFrame:
    """Undo `pack_row` and append `added_cols`, which replace original columns of the same name."""
    replaced_cols = {name.lower() for name in added_cols}
    retained_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in replaced_cols
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in retained_cols), *added_cols
    )

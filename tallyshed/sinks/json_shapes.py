"""Serialise rows to JSON. Nulls are always written, and non-ASCII characters are not escaped.

The `json_` functions return a DataFrame with a single string column, ready for `Draft.write`.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from tallyshed.workspace import materialize

# Spark pads part file numbers to five digits, so file names sort incorrectly beyond this limit.
_MAX_PARTS = 100_000


def to_json_object(*columns: Column | str) -> Column:
    """Serialise columns as a JSON object. Structs become nested objects."""
    return to_json(struct(*columns), {"ignoreNullFields": "false"})


def to_labelled_json(labels: Mapping[str, str]) -> Column:
    """Serialise columns as a JSON object, using `labels` to map column names to JSON keys."""
    return to_json_object(*(col(name).alias(label) for name, label in labels.items()))


def to_json_tuple(*columns: str) -> Column:
    """Serialise scalar columns as a positional JSON array, preserving each value's type."""
    # Avoid an array of variants: Spark renders their strings in the JVM's default charset.
    elements = (btrim(to_json(array(name)), lit("[]")) for name in columns)
    return concat(lit("["), concat_ws(",", *elements), lit("]"))


def json_lines(rows: DataFrame, shape: Column | None = None) -> DataFrame:
    """Serialise any number of rows as JSON Lines, by default as objects with all columns."""
    return rows.select((to_json_object("*") if shape is None else shape).alias("value"))


def json_array(top: DataFrame, shape: Column | None = None) -> DataFrame:
    """Serialise a bounded top-N result as one JSON array ordered by `rank_no`, or `[]` if empty.

    By default, each element is an object with all columns except `rank_no`.
    """
    return top.select(_ranked_element(top, shape)).coalesce(1).agg(_concat_json_array())


def json_long_array(ranked: DataFrame, shape: Column | None = None) -> DataFrame:
    """Serialise a ranking of any size like `json_array`, but with one element per line.

    Each task writes a range of ranks, so concatenating the part files in name order gives the
    complete array.
    """
    comma = when(col("element.rank_no") > 1, ",").otherwise("")
    elements = ranked.select(_ranked_element(ranked, shape))
    lines = elements.select(
        "element.rank_no", concat(comma, "element.text").alias("value")
    )
    brackets = ranked.sparkSession.sql(f"VALUES (0L, '['), ({2**63 - 1}L, ']')")
    return lines.union(brackets).orderBy("rank_no").select("value")


def json_unordered_array(lines: DataFrame) -> DataFrame:
    """Combine any number of JSON lines into one unordered array without a shuffle.

    The layout matches `json_long_array`. An arbitrary line becomes the first element, and the rest
    are prefixed with a comma in place. The lines are materialised first so that a retried task
    excludes the same first element.
    """
    staged_lines = materialize(
        lines.withColumn("line_id", monotonically_increasing_id()), "elements"
    )
    single_row_df = lines.sparkSession.range(1, numPartitions=1)
    first_line = staged_lines.first()
    if first_line is None:
        return single_row_df.select(lit("[]").alias("value"))
    header = single_row_df.select(explode(lit(["[", first_line.value])).alias("value"))
    body = staged_lines.filter(col("line_id") != first_line.line_id).select(
        concat(lit(","), "value")
    )
    return header.union(body.coalesce(_MAX_PARTS - 2)).union(
        single_row_df.select(lit("]"))
    )


def parse_tuples(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse lines written with `to_json_tuple` into typed columns, followed by the raw line."""
    parsed_lines = lines.select(
        "value", from_json("value", "array<string>").alias("elements")
    )
    columns = (
        get("elements", index).cast(field.dataType).alias(field.name)
        for index, field in enumerate(schema)
    )
    return parsed_lines.select(*columns, "value")


def _ranked_element(ranked: DataFrame, shape: Column | None) -> Column:
    json_text = (
        to_json_object(*ranked.drop("rank_no").columns) if shape is None else shape
    )
    return struct("rank_no", json_text.alias("text")).alias("element")


def _concat_json_array() -> Column:
    sorted_elements = sort_array(collect_list("element"))["text"]
    return concat(lit("["), array_join(sorted_elements, ","), lit("]")).alias("value")

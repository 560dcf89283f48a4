"""Read published JSON documents to validate them or to compare two versions.

A document is a folder of part files. It is either a single line, or an array with each bracket and
element on its own line. This makes it splittable, so documents of any size can be read in parallel.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    format_string,
    from_json,
    greatest,
    inline,
    lit,
    ltrim,
    map_entries,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    split_part,
    struct,
    substr,
    transform,
    when,
)

from tallyshed.operators.dimensions import join_dimension
from tallyshed.workspace import materialize

# `from_json` parses 7 and "7" to the same string, so prefix every JSON string with a marker first.
_STRING = r'"((?:[^"\\]++|\\.)*+")'
_STRING_MARKER = "'"


def read_scalars(spark: SparkSession, folders: Iterable[str]) -> DataFrame:
    """Flatten document elements, nested up to two levels, to one row per string, number or null.

    `report` is the folder name, and `item_no` is the element's 1-based index. `field_name` is the
    object key or the 1-based array index; nested names are joined with `/`.
    """
    elements = read_elements(spark, folders)
    item_key = ("report", "item_no")
    value = col("value")
    marked = elements.withColumn(
        "value", regexp_replace(value, _STRING, f'"{_STRING_MARKER}$1')
    )
    outer = marked.select(*item_key, _explode_members(value).alias("outer", "value"))
    inner = outer.select(
        *item_key, "outer", _explode_members(value).alias("inner", "value")
    )
    return inner.select(
        *item_key,
        concat_ws("/", "outer", "inner").alias("field_name"),
        when(value.startswith(_STRING_MARKER), _strip_marker(value)).alias(
            "text_value"
        ),
        when(~value.startswith(_STRING_MARKER), value.try_cast("double")).alias(
            "number_value"
        ),
    )


def read_elements(spark: SparkSession, folders: Iterable[str]) -> DataFrame:
    """Return each element's JSON text as (report, item_no, value). A top-level object is item 1."""
    value = col("value")
    line_no = col("line_no")
    is_single_line = col("line_count") == 1
    lines = _read_numbered_lines(spark, folders)
    data_lines = lines.filter(
        is_single_line | line_no.between(2, col("line_count") - 1)
    )
    elements = when(
        is_single_line & value.startswith("["), from_json(value, "array<string>")
    ).otherwise(array(ltrim(value, lit(","))))
    first_item = greatest(line_no - 1, lit(1)).alias("first_item")
    items = data_lines.select(
        "report", first_item, posexplode(elements).alias("offset", "value")
    )
    return items.select(
        "report", (col("first_item") + col("offset")).alias("item_no"), "value"
    )


def _read_numbered_lines(spark: SparkSession, folders: Iterable[str]) -> DataFrame:
    """Read lines with `report`, `line_no` and `line_count`, sorting only the per-split counts."""
    path = col("_metadata.file_path")
    start = col("_metadata.file_block_start")
    raw_lines = spark.read.text(list(folders)).select(
        "value",
        format_string("%s@%019d", path, start).alias("split"),
        monotonically_increasing_id().alias("line_id"),
    )
    lines = materialize(raw_lines, "lines")
    sizes = lines.groupBy("split").agg(
        count("*").alias("size"), F.max("line_id").alias("last")
    )
    report_window = Window.partitionBy("report")
    splits = sizes.withColumn("report", split_part("split", lit("/"), lit(-2))).select(
        "split",
        "report",
        (F.sum("size").over(report_window.orderBy("split")) - col("last")).alias(
            "shift"
        ),
        F.sum("size").over(report_window).alias("line_count"),
    )
    joined = join_dimension(
        lines, materialize(splits, "splits"), "split", spread_by="line_id"
    )
    return joined.withColumn("line_no", col("line_id") + col("shift"))


def _explode_members(value: Column) -> Column:
    """Explode an object or array into (name, value) rows. A scalar yields one unnamed row."""
    object_members = transform(
        map_entries(from_json(value, "map<string,string>")),
        lambda entry: _member_struct(_strip_marker(entry["key"]), entry["value"]),
    )
    array_members = transform(
        from_json(value, "array<string>"),
        lambda member, index: _member_struct(index + 1, member),
    )
    members = when(value.startswith("{"), object_members).when(
        value.startswith("["), array_members
    )
    return inline(members.otherwise(array(_member_struct(lit(None), value))))


def _member_struct(name: Column, value: Column) -> Column:
    return struct(name.cast("string").alias("name"), value.alias("value"))


def _strip_marker(text: Column) -> Column:
    return substr(text, lit(len(_STRING_MARKER) + 1))

"""Parse delivered files into raw records in a single pass, without a shuffle.

Python only fetches bytes and converts the two binary formats to JSON. Splitting files into records
and records into fields happens in the JVM. Every format yields two string arrays per record,
`keys` and `values`, so a single type conversion step handles all six formats.
"""

from collections.abc import Mapping
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    concat,
    forall,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    ltrim,
    map_keys,
    map_values,
    size,
    split,
    struct,
    to_json,
    try_validate_utf8,
    when,
)

from tallyshed.functions.text import (
    block_keys,
    block_values,
    split_csv_fields,
    split_csv_records,
    split_fields,
    lookup_value,
)
from tallyshed.operators.projection import (
    ProjectionSteps,
    with_pushdown_barrier,
    with_steps,
)
from tallyshed.sources import file_tasks
from tallyshed.sources.feeds import Feed

FILE_COLUMNS = ("file_id", "file_key", "file_name", "file_kind", "byte_count")
BINARY_KINDS = ("msgpack", "pickle")
OBJECT_KINDS = (*BINARY_KINDS, "json")
KEYED_KINDS = (*OBJECT_KINDS, "blocks")
ALL_KINDS = (*KEYED_KINDS, "lines", "csv")

_JSON_LIST_SCHEMA = "struct<objects:array<map<string,string>>,whole:boolean>"
_BLOCK_DELIMITER_PATTERN = r"(?md)^=====\r?(?:\n|\z)"


def select_feed_files(delivery_df: DataFrame, feed: Feed) -> DataFrame:
    """Select a feed's files by excluding the formats read by the delivery's other feeds."""
    return delivery_df.filter(~col("file_kind").isin(list(feed.others)))


def parse_files(files_df: DataFrame, feed: Feed, trusted: bool = False) -> DataFrame:
    """Return one row per file with its `records`, or an error in `problem` if it is unreadable.

    Setting `trusted` allows pickles to reference code, which then runs on the executors.
    """
    parsed_df = with_steps(_fetch_payloads(files_df, feed, trusted), _file_steps(feed))
    return parsed_df.select(*FILE_COLUMNS, "problem", "header", "records")


def read_records(files_df: DataFrame, feed: Feed, trusted: bool = False) -> DataFrame:
    """Return one row per record in file order, with `record_no`, `keys`, `values` and `record`.

    `reason` is `field_count` for a positional record with the wrong number of fields. An unreadable
    file yields one row with `record_no` 0, reason `unreadable` and the error message in `record`.
    """
    explode_expr = (
        "posexplode(if(problem IS NULL, records, array(NULL))) AS (position, raw)"
    )
    exploded_df = parse_files(files_df, feed, trusted).selectExpr(
        *FILE_COLUMNS, "problem", "header", explode_expr
    )
    records_df = with_pushdown_barrier(
        with_steps(exploded_df, _record_steps(feed)), "reason", _reject_reason(feed)
    )
    return records_df.select(
        *FILE_COLUMNS, "record_no", "keys", "values", "reason", "record"
    )


def read_fields(files_df: DataFrame, feed: Feed, trusted: bool = False) -> DataFrame:
    """Read records with one string column per feed field. Missing or nil values become null."""
    return (
        read_records(files_df, feed, trusted)
        .withColumns(_field_columns(feed))
        .drop("keys", "values")
    )


def record_text(record: Column) -> Column:
    """Return the full raw text of a `record`, or its JSON representation for object formats."""
    return coalesce(record["text"], to_json(record["object"]))


def _fetch_payloads(files_df: DataFrame, feed: Feed, trusted: bool) -> DataFrame:
    """Load each file's text as bytes into `payload`, or record the error in `problem`."""
    if "payload" in files_df.columns and not set(feed.kinds) & set(BINARY_KINDS):
        return files_df.selectExpr("*", "string(NULL) AS problem")
    source_column = "payload" if "payload" in files_df.columns else "location"
    schema = f"{files_df.select(*FILE_COLUMNS).schema.toDDL()}, payload binary, problem string"
    task = partial(file_tasks.fetch_as_text, trusted=trusted)
    return files_df.select(*FILE_COLUMNS, source_column).mapInArrow(task, schema)


@cache
def _file_steps(feed: Feed) -> ProjectionSteps:
    """Build the projections that parse `payload` into `records`, a CSV `header` and `problem`."""
    text = col("text")
    chunks = col("pieces")
    objects = col("list.objects")
    is_csv = col("file_kind") == "csv"
    decoded = try_validate_utf8(col("payload").cast("string"))
    split_exprs = {
        "lines": F.filter(split(text, "\r?\n"), _is_non_blank),
        "blocks": F.filter(split(text, _BLOCK_DELIMITER_PATTERN), _is_non_blank),
        "csv": split_csv_records(text, feed.delimiter),
    }
    body = when(is_csv, array_remove(F.slice(chunks, 2, size(chunks)), "")).otherwise(
        chunks
    )
    records = arrays_zip(
        coalesce(body, array()).alias("text"),
        coalesce(objects, array()).alias("object"),
    )

    is_valid_list = col("list.whole") & forall(objects, isnotnull)
    parse_error = (
        when(~col("file_kind").isin(*feed.kinds), "unexpected kind of file")
        .when(text.isNull(), "not UTF-8")
        .when(
            isnotnull("list") & ~is_valid_list.eqNullSafe(True),
            "not one list of records",
        )
    )
    for name in feed.required_columns:
        parse_error = parse_error.when(
            ~array_contains("header", name), f"header lacks {name}"
        )

    return (
        {"text": ltrim(decoded, lit("\N{BYTE ORDER MARK}"))},
        {
            "pieces": _dispatch_by_kind(feed, split_exprs, "array<string>"),
            "list": _dispatch_by_kind(
                feed, {"objects": _parse_json_list(text)}, _JSON_LIST_SCHEMA
            ),
        },
        {"header": when(is_csv, split_csv_fields(get(chunks, 0), feed.delimiter))},
        {"problem": coalesce("problem", parse_error), "records": records},
    )


@cache
def _record_steps(feed: Feed) -> ProjectionSteps:
    """Build the projection that numbers each `raw` record and extracts its `keys` and `values`."""
    text = col("raw.text")
    field_map = col("raw.object")
    declared_keys = lit([field.key for field in feed.fields])
    keys = {
        "objects": map_keys(field_map),
        "lines": declared_keys,
        "blocks": block_keys(text),
        "csv": col("header") if feed.required_columns else declared_keys,
    }
    values = {
        "objects": map_values(field_map),
        "lines": split_fields(text, feed.separator),
        "blocks": block_values(text),
        "csv": split_csv_fields(text, feed.delimiter),
    }
    record_no = when(isnull("problem"), col("position") + 1).otherwise(0)
    return (
        {
            "record_no": record_no.cast("bigint"),
            "keys": _dispatch_by_kind(feed, keys, "array<string>"),
            "values": _dispatch_by_kind(feed, values, "array<string>"),
            "record": struct(coalesce("problem", text).alias("text"), field_map),
        },
    )


@cache
def _reject_reason(feed: Feed) -> Column:
    field_count_diff = size("values") - len(feed.fields)
    mismatch_by_kind = {
        "lines": field_count_diff != 0,
        **({} if feed.required_columns else {"csv": field_count_diff < 0}),
    }
    unreadable = when(isnotnull("problem"), "unreadable")
    return unreadable.when(
        _dispatch_by_kind(feed, mismatch_by_kind, "boolean"), "field_count"
    )


@cache
def _field_columns(feed: Feed) -> dict[str, Column]:
    keys, values = col("keys"), col("values")
    return {
        field.column: lookup_value(field.key, keys, values) for field in feed.fields
    }


def _dispatch_by_kind(
    feed: Feed, exprs_by_kind: Mapping[str, Column], data_type: str
) -> Column:
    """Select the expression for each row's `file_kind`. The `objects` key covers `OBJECT_KINDS`.

    Formats the feed does not use are omitted from the query plan.
    """
    result = lit(None).cast(data_type)
    for name, expr in exprs_by_kind.items():
        kinds = OBJECT_KINDS if name == "objects" else (name,)
        if set(kinds) & set(feed.kinds):
            result = when(col("file_kind").isin(*kinds), expr).otherwise(result)
    return result


def _is_non_blank(text: Column) -> Column:
    return text.rlike(r"(?U)\S")


def _parse_json_list(text: Column) -> Column:
    """Parse a JSON array of objects into an (objects, whole) struct.

    `from_json` accepts a single object as an array and ignores anything after the first value.
    Wrapping the input in an object with a trailing sentinel field makes both cases detectable.
    """
    wrapped = concat(lit('{"objects":'), text, lit(',"whole":true}'))
    return from_json(wrapped, _JSON_LIST_SCHEMA, {"allowSingleQuotes": "false"})

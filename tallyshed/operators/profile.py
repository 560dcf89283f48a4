"""Profile every column of a table in a single scan."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    inline,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import BooleanType, FractionalType, IntegralType, StructField

_SLOT_TYPES = {"text": "string", "flag": "boolean", "whole": "bigint", "real": "double"}


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's row, null, default and exact distinct counts, plus min, max and mean.

    Defaults are the load defaults ("", 0, false). Cells are first counted by (column, value), which
    allows map-side aggregation and stays balanced under any skew. A small second aggregation then
    computes all the metrics.
    """
    unpivoted_df = df.select(inline(array(*map(_to_typed_cell, df.schema))))
    counts_df = unpivoted_df.groupBy("column_name", *_SLOT_TYPES).agg(
        F.count("*").alias("times")
    )
    # One uncounted placeholder row per column ensures an empty table's columns are still listed.
    placeholder_df = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(df.columns)).alias("column_name")
    )

    count = col("times")
    number = coalesce("real", col("whole").cast("double"))
    is_null = isnull("text") & isnull("flag") & number.isNull()
    is_default = (col("text") == "") | ~col("flag") | (number == 0)
    return (
        counts_df.unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            zeroifnull(F.sum(count)).alias("row_count"),
            zeroifnull(F.sum(when(is_null, count))).alias("null_count"),
            zeroifnull(F.sum(when(is_default, count))).alias("default_count"),
            count_if(~is_null).alias("distinct_count"),
            F.min(number).alias("min_value"),
            F.max(number).alias("max_value"),
            (F.sum(number * count) / F.sum(when(number.isNotNull(), count))).alias(
                "mean_value"
            ),
        )
    )


def _to_typed_cell(field: StructField) -> Column:
    """Wrap a column in a struct with one slot per type, so all columns unpivot to one schema."""
    type_classes = {"flag": BooleanType, "whole": IntegralType, "real": FractionalType}
    target_slot = next(
        (slot for slot, cls in type_classes.items() if isinstance(field.dataType, cls)),
        "text",
    )
    slots = (
        (col(field.name) if slot == target_slot else lit(None))
        .cast(data_type)
        .alias(slot)
        for slot, data_type in _SLOT_TYPES.items()
    )
    return struct(lit(field.name).alias("column_name"), *slots)

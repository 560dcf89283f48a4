"""Normalisation: extract (id, name) dimension tables and split wide tables into narrow ones.

Names are compared exactly. Null is treated as a regular name and sorts first.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat_ws, isnull, octet_length

from tallyshed.operators.numbering import get_max_id, with_row_ids
from tallyshed.operators.skew import lookup_join
from tallyshed.workspace import get_broadcast_threshold

# Per-row hash table overhead, excluding the row's values.
_BYTES_PER_ENTRY = 48


def build_dimension(fact_df: DataFrame, key_col: str, name_col: str) -> DataFrame:
    """Assign surrogate keys to the distinct values of `name_col`, from 1 in code point order."""
    return with_row_ids(fact_df.select(name_col).distinct(), key_col, [name_col])


def find_new_members(
    dim_df: DataFrame, fact_df: DataFrame, key_col: str, name_col: str
) -> DataFrame:
    """Return the names missing from the dimension, with ids continuing after its maximum id."""
    all_df = dim_df.select(key_col, name_col).unionByName(
        fact_df.select(name_col), allowMissingColumns=True
    )
    new_df = (
        all_df.groupBy(name_col)
        .agg(F.min(key_col).alias(key_col))
        .filter(isnull(key_col))
        .select(name_col)
    )
    return with_row_ids(
        new_df, key_col, [name_col], first=get_max_id(dim_df, key_col) + 1
    )


def lookup_key(
    fact_df: DataFrame, dim_df: DataFrame, key_col: str, name_col: str
) -> DataFrame:
    """Add the surrogate key to each fact row: the lowest if several match, null if none does."""
    return join_dimension(
        fact_df, dim_df.groupBy(name_col).agg(F.min(key_col).alias(key_col)), name_col
    )


def join_dimension(
    fact_df: DataFrame, dim_df: DataFrame, on: str, spread_by: str | None = None
) -> DataFrame:
    """Left join a dimension that is unique on `on`, preserving the fact row count.

    The dimension is broadcast only if its measured size is within the session's threshold.
    Otherwise the join shuffles and hot keys are salted; see `lookup_join` for `spread_by`.
    """
    row_text = concat_ws("", *(col(column).cast("string") for column in dim_df.columns))
    size_bytes = (
        dim_df.agg(F.sum(octet_length(row_text) + _BYTES_PER_ENTRY)).first()[0] or 0
    )
    if size_bytes <= get_broadcast_threshold(fact_df.sparkSession):
        return lookup_join(
            fact_df, broadcast(dim_df), [on], "left", null_safe=True, splits={}
        )
    return lookup_join(
        fact_df, dim_df, [on], "left", null_safe=True, spread_by=spread_by
    )


def split_table(
    df: DataFrame,
    key_col: str,
    table_columns: Mapping[str, Sequence[str]],
    required_columns: Mapping[str, Sequence[str]],
) -> dict[str, DataFrame]:
    """Split into narrow tables sharing `key_col`. Each drops rows with a null required column."""
    return {
        table: df.dropna(subset=list(required_columns.get(table, ()))).select(
            key_col, *columns
        )
        for table, columns in table_columns.items()
    }

"""Common report operators: filters, top-k rankings, summary statistics and frequency counts.

Expression arguments accept a `Column` or a Spark SQL string. SQL strings are executed as code, so
they must come from a trusted caller.
"""

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, row_number

from tallyshed.operators.numbering import with_row_ids

Expression = Column | str


class InvalidExpressionError(ValueError):
    """Raised when a SQL expression cannot be parsed or is invalid for the target table."""


def resolve_expression(df: DataFrame, expression: Expression) -> Column:
    """Convert a SQL string to a column, validating it against the schema before any job runs."""
    if isinstance(expression, Column):
        return expression
    if expression in df.columns:
        return col(f"`{expression.replace('`', '``')}`")
    try:
        df.select(F.expr(expression))
    except AnalysisException as error:
        cause = error.getMessage().strip().splitlines()[0]
        raise InvalidExpressionError(
            f"cannot use {expression!r} on the columns {', '.join(df.columns)}: {cause}"
        ) from error
    return F.expr(expression)


def filter_rows(df: DataFrame, predicate: Expression | None) -> DataFrame:
    """Filter by the predicate, treating null as false. Return all rows if there is no predicate."""
    if predicate is None:
        return df
    try:
        return df.filter(resolve_expression(df, predicate))
    except AnalysisException as error:
        raise InvalidExpressionError(
            f"{predicate!r} is not a condition on single rows"
        ) from error


def relabel(df: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Select and rename the columns in `aliases`, in the order given."""
    return df.select(*(col(name).alias(alias) for name, alias in aliases.items()))


def top_k(
    df: DataFrame,
    by: Expression,
    k: int,
    *,
    ties: Sequence[str],
    descending: bool = False,
    where: Expression | None = None,
) -> DataFrame:
    """Return the first k rows ordered by an expression, with `rank_no` as the first column.

    Null sorts as the lowest value. Ties are broken by the `ties` columns, ascending. Each task
    keeps its local top k, and only the final k rows are ranked.
    """
    sort_key = resolve_expression(df, by)
    order_by = [sort_key.desc() if descending else sort_key.asc(), *ties]
    top_df = filter_rows(df, where).orderBy(*order_by).limit(k)
    rank = row_number().over(Window.orderBy(*order_by))
    return top_df.select(rank.cast("bigint").alias("rank_no"), "*")


def top_k_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Expression], k: int
) -> DataFrame:
    """Return the first k rows of each group, with `rank_no`.

    Spark also applies the group limit on the map side, so a hot group shuffles at most k rows per
    input task.
    """
    rank = row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    top_df = df.withColumn("rank_no", rank).filter(col("rank_no") <= k)
    return top_df.withColumn("rank_no", col("rank_no").cast("bigint"))


def statistics(
    df: DataFrame,
    value: Expression,
    name: str = "value",
    by: Mapping[str, Expression] | None = None,
) -> DataFrame:
    """Compute `total_`, `min_`, `max_` and `avg_<name>` of non-null values, null if there are none.

    Without `by`, returns exactly one row. With `by`, returns one row per group (including the null
    group), with the grouping columns first and `row_count` last.
    """
    column = resolve_expression(df, value)
    agg_exprs = [
        F.sum(column).alias(f"total_{name}"),
        F.min(column).alias(f"min_{name}"),
        F.max(column).alias(f"max_{name}"),
        avg(column).alias(f"avg_{name}"),
    ]
    if not by:
        return df.agg(*agg_exprs)
    group_cols = [
        resolve_expression(df, expr).alias(alias) for alias, expr in by.items()
    ]
    return df.groupBy(*group_cols).agg(*agg_exprs, count("*").alias("row_count"))


def frequency(
    df: DataFrame, by: Expression, name: str, count_nulls: bool = True
) -> DataFrame:
    """Return each value, as `name`, with its `frequency`. Null's is 0 unless `count_nulls`."""
    values_df = df.select(resolve_expression(df, by).alias(name))
    return values_df.groupBy(name).agg(
        count("*" if count_nulls else name).alias("frequency")
    )


def ranked_frequency(df: DataFrame, by: Expression, name: str) -> DataFrame:
    """Return value counts with `rank_no`, ranked by descending frequency and then by value."""
    return with_row_ids(frequency(df, by, name), "rank_no", [desc("frequency"), name])


def rows_at_max(df: DataFrame, column: str) -> DataFrame:
    """Return all rows tied for the maximum value of a column."""
    return df.filter(col(column) == df.agg(F.max(column)).scalar())

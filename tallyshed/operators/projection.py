"""Projection helpers that reduce the cost of parsing."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode

ProjectionSteps = tuple[dict[str, Column], ...]


def with_steps(df: DataFrame, steps: ProjectionSteps) -> DataFrame:
    """Add columns in steps, where each step may reference columns from earlier ones.

    Steps reference columns only by name, so they can be built once and cached. This matters for
    streaming: each of the hundreds of expressions in a parser takes several JVM calls to build.
    """
    return reduce(lambda acc, step: acc.withColumns(step), steps, df)


def with_pushdown_barrier(
    df: DataFrame, col_name: str, expression: Column
) -> DataFrame:
    """Add a column like `withColumn`, but prevent predicate pushdown from re-evaluating it.

    Spark pushes a filter below a projection by inlining the projected expressions at every
    reference, which multiplies the cost of parsing. Filters on generator output are not pushed
    down, and exploding a single-element array yields exactly one row.
    """
    return df.withColumn(col_name, expression).withColumn(
        col_name, explode(array(col_name))
    )

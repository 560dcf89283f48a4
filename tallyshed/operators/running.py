"""Skew-resistant running aggregates per key, with bounded window partitions.

Rows are ordered by an integer position that is unique within each key. Bucketing positions into
blocks of 2**bits therefore bounds the size of every (key, block) window, even for hot keys. The
aggregate of the preceding blocks is computed recursively, over one summary row per block.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, shiftright, struct, zeroifnull

BLOCK_BITS = 16


@dataclass(frozen=True)
class Span:
    """An inclusive range of positions, which determines how many block levels are needed."""

    low: int
    high: int

    @classmethod
    def of(cls, df: DataFrame, position_col: str) -> "Span":
        """Compute a column's range. A table's span is also valid for any subset of its rows."""
        low, high = df.agg(F.min(position_col), F.max(position_col)).first()
        return cls(low or 0, high or 0)

    def fits(self, bits: int) -> bool:
        """Return whether the span covers at most 2**bits positions."""
        return self.high - self.low < 1 << bits

    def in_blocks(self, bits: int) -> "Span":
        """Return the corresponding span of block numbers."""
        return Span(self.low >> bits, self.high >> bits)


@dataclass(frozen=True)
class Measure:
    """An associative aggregate of `value`. Null represents empty input.

    `finish(aggregate(values))` aggregates a set of rows, and `merge(earlier, later)` combines two
    partial results. Both return the same type as `value`.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    finish: Callable[[Column], Column] = lambda result: result


def total(value: Column) -> Measure:
    """Build a sum measure that yields 0 for empty input."""
    return Measure(value, F.sum, lambda earlier, later: earlier + later, zeroifnull)


def min_measure(value: Column) -> Measure:
    """Build a min measure. On a struct starting with the position, it gives the earliest value."""
    return Measure(value, F.min, least)


def max_measure(value: Column) -> Measure:
    """Build a max measure. On a struct starting with the position, it gives the latest value."""
    return Measure(value, F.max, greatest)


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    measures: Mapping[str, Measure],
    span: Span,
    bits: int = BLOCK_BITS,
) -> DataFrame:
    """Add each measure, aggregated over rows with the same key and a strictly lower position.

    Null is treated as a regular key. The input is read once per level, so materialize it first if
    it is expensive to compute.
    """

    def build_window_exprs(*partition_cols: str) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols).orderBy(position_col)
        frame = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: m.finish(m.aggregate(m.value).over(frame))
            for name, m in measures.items()
        }

    if span.fits(bits):
        return df.withColumns(build_window_exprs(*keys))

    block_col = f"{position_col}_block"
    block_keys = [*keys, block_col]
    bucketed_df = df.withColumn(block_col, shiftright(position_col, bits))
    summary_df = bucketed_df.groupBy(*block_keys).agg(
        *(
            m.finish(m.aggregate(m.value)).alias(f"{block_col}_{name}")
            for name, m in measures.items()
        )
    )
    block_measures = {
        name: replace(m, value=col(f"{block_col}_{name}"))
        for name, m in measures.items()
    }
    prefix_df = with_preceding_aggregates(
        summary_df, keys, block_col, block_measures, span.in_blocks(bits), bits
    ).select(struct(*block_keys).alias("_cell"), struct(*measures).alias("_carried"))
    # A struct join key is null-safe and lets the window reuse the join's partitioning.
    joined_df = bucketed_df.withColumn("_cell", struct(*block_keys)).join(
        prefix_df, "_cell"
    )
    merged_cols = [
        measures[name].merge(col("_carried")[name], local_agg).alias(name)
        for name, local_agg in build_window_exprs("_cell").items()
    ]
    return joined_df.select(*df.columns, *merged_cols)

"""Helpers for comparing results as multisets of rows, with a 1e-9 relative tolerance for floats."""

import io
import json
import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from tallyshed.sinks.store import Version
from tallyshed.sources.tables import SCHEMAS

SQL_TYPES = {"VARCHAR": "string"}


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    return sort_rows(map(tuple, df.collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first. Floats are compared last to limit reordering from rounding."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (value is not None, 0 if isinstance(value, float) else value)
            for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def close(left: object, right: object) -> bool:
    """Return whether two values match in type and value, comparing floats with a tolerance."""
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right and type(left) is type(right)


def assert_rows_equal(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, ignoring order."""
    actual = collect_sorted_rows(df)
    expected = sort_rows(map(tuple, expected))
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, tables: Iterable[str] = SCHEMAS
) -> None:
    """Assert that the DataFrame's column names, types and rows match DuckDB's result for `sql`."""
    with duckdb.connect() as conn:
        for name in tables:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(name)
        result = conn.sql(sql)
        types = [
            SQL_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        expected_dtypes = list(zip(result.columns, types))
        assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
        assert_rows_equal(df, result.fetchall())


def read_report_bytes(version: Version, name: str) -> bytes:
    """Concatenate a report's part files in filename order."""
    files = sorted(
        Path(version.report_folder(name).removeprefix("file:")).glob("part-*")
    )
    return b"".join(file.read_bytes() for file in files)


def read_report_jsonl(version: Version, name: str) -> list:
    """Parse a report as JSON Lines."""
    return [json.loads(line) for line in read_report_bytes(version, name).splitlines()]


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by `explain`."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = [
        row[1] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)

"""Builders for shared DuckDB SQL fragments."""


def integer_sql(expr: str) -> str:
    """Build SQL that parses a string as a BIGINT, or returns null if it is invalid."""
    return rf"""CASE WHEN regexp_full_match({expr}, '\s*[+-]?[0-9]+\s*')
        THEN try_cast({expr} AS BIGINT) END"""


def real_sql(expr: str) -> str:
    """Build SQL that parses a string as a DOUBLE, or returns null if it is invalid."""
    pattern = r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS DOUBLE) END"


def us_date_sql(expr: str) -> str:
    """Build SQL that parses a month/day/year string as a DATE, or returns null if it is invalid."""
    return f"""CASE WHEN regexp_full_match({expr}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
        THEN try_strptime({expr}, '%m/%d/%Y')::DATE END"""


def strip(expr: str) -> str:
    """Build SQL that trims leading and trailing whitespace."""
    return rf"regexp_replace({expr}, '^\s+|\s+$', '', 'g')"


def nulls_first(*columns: str) -> str:
    """Build an ORDER BY list that sorts each column ascending with nulls first."""
    return ", ".join(f"{column} NULLS FIRST" for column in columns)


def top_k_sql(from_clause: str, order_by: str, limit: int) -> str:
    """Build a query for the first `limit` rows in sort order, with a leading `rank_no` column."""
    return f"""
SELECT row_number() OVER (ORDER BY {order_by}) AS rank_no, * FROM {from_clause} QUALIFY rank_no <= {limit}
"""


def stats_sql(expr: str, suffix: str, sum_type: str = "DOUBLE") -> str:
    """Build a SELECT list with the sum, min, max and mean of an expression."""
    return f"""sum({expr})::{sum_type} AS total_{suffix}, min({expr}) AS min_{suffix},
       max({expr}) AS max_{suffix}, avg({expr}) AS avg_{suffix}"""


def normalise_sql(expr: str) -> str:
    """Build SQL that normalises Unicode form, case and spaces for comparing spellings."""
    return f"trim(regexp_replace(lower(nfc_normalize({expr})), ' +', ' ', 'g'), ' ')"


def suggestions_sql(
    table: str, lookup_table: str, column: str, count_alias: str, match_alias: str
) -> str:
    """Build a query for values missing from the lookup table and their best match within one edit.

    Two strings are within one edit if they share a prefix and suffix around a gap of at most one
    code point.
    """

    def edit_keys_sql(relation: str) -> str:
        return f"""(
        SELECT *, left(text, cut) AS head, substr(text, cut + width + 1) AS tail
        FROM (SELECT *, unnest([0, 1]) AS width
              FROM (SELECT *, unnest(range(length(text) + 1)) AS cut FROM {relation})))"""

    return f"""
WITH known AS (SELECT DISTINCT {column} AS {match_alias}, {normalise_sql(column)} AS text FROM {lookup_table}),
strays AS (
    SELECT {column}, count(*) AS {count_alias}, {normalise_sql(column)} AS text
    FROM {table} ANTI JOIN {lookup_table} USING ({column}) WHERE {column} <> '' GROUP BY {column}
),
best AS (
    SELECT {column}, {match_alias}, (a.text <> b.text)::BIGINT AS edits
    FROM {edit_keys_sql("strays")} a JOIN {edit_keys_sql("known")} b USING (head, tail)
    QUALIFY row_number() OVER (PARTITION BY {column} ORDER BY edits, {match_alias}) = 1
)
SELECT {column}, {count_alias}, {match_alias}, edits FROM strays LEFT JOIN best USING ({column})
"""

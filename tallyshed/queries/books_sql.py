"""DuckDB SQL equivalents of the catalogue reports."""

from tallyshed.queries.support_sql import nulls_first, stats_sql, top_k_sql

_ORDER_BY_VIEWS = "view_count DESC NULLS LAST, " + nulls_first(
    "title", "author", "genre", "page_count", "published_year", "isbn", "rating"
)

BOOKS_TOP_VIEWED = top_k_sql("books", _ORDER_BY_VIEWS, 76)

BOOKS_TOP_VIEWED_WELL_RATED = top_k_sql("books WHERE rating > 4", _ORDER_BY_VIEWS, 76)

BOOKS_RATING_STATS = f"SELECT {stats_sql('rating', 'rating')} FROM books"

BOOKS_GENRE_FREQUENCY = """
SELECT row_number() OVER (ORDER BY count(*) DESC, genre NULLS FIRST) AS rank_no,
       genre, count(*) AS frequency
FROM books GROUP BY genre
"""

BOOK_WORK_GROUPS = """
WITH RECURSIVE
titles AS (SELECT title, count(*) AS own_rows FROM books WHERE title <> '' GROUP BY title),
editions AS (SELECT DISTINCT title, isbn FROM books WHERE title <> '' AND isbn <> ''),
reached(title, other) AS (
    SELECT title, title FROM titles
    UNION
    SELECT reached.title, b.title
    FROM reached JOIN editions a ON a.title = reached.other JOIN editions b USING (isbn)
)
SELECT reached.title, min(other) AS work_title, count(*) AS title_count,
       sum(own_rows)::BIGINT AS book_rows
FROM reached JOIN titles ON titles.title = reached.other
GROUP BY reached.title
"""

FILTER_COMPARE = "SELECT * FROM books WHERE rating > 4"

ROWS_AT_MAX = "SELECT * FROM books QUALIFY rating = max(rating) OVER ()"

DISTINCT_VALUES = "SELECT DISTINCT author FROM books"

BUILD_DIMENSION = """
SELECT row_number() OVER (ORDER BY author NULLS FIRST) AS author_id, author
FROM books GROUP BY author
"""

EMPTY_TO_NULL = """
SELECT * REPLACE (nullif(title, '') AS title, nullif(author, '') AS author,
                  nullif(genre, '') AS genre, nullif(isbn, '') AS isbn)
FROM books
"""

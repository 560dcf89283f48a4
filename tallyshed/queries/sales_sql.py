"""DuckDB SQL for the sales reports, using a plain join that fans out on duplicate titles."""

from tallyshed.queries.support_sql import (
    nulls_first,
    stats_sql,
    suggestions_sql,
    us_date_sql,
)

_SALE_DAY = us_date_sql("sale_date")
_BOOKS_JOIN_SALES = "books JOIN book_sales USING (title)"
_MATCHED_SALES = "book_sales SEMI JOIN books USING (title)"
_PRICE_EXTREMES = """
       first(title ORDER BY price NULLS FIRST, title) AS cheapest_title,
       first(price ORDER BY price NULLS FIRST, title) AS cheapest_price,
       last(title ORDER BY price NULLS FIRST, title) AS dearest_title,
       last(price ORDER BY price NULLS FIRST, title) AS dearest_price
"""

BOOK_PRICES_AND_PLACES = f"SELECT title, price, place FROM {_BOOKS_JOIN_SALES}"

GENRE_PRICE_AND_SALES = f"""
SELECT genre, avg(price) AS avg_price, count(price) AS sale_count FROM {_BOOKS_JOIN_SALES} GROUP BY genre
"""

CHEAPEST_AND_DEAREST_BOOK = f"SELECT {_PRICE_EXTREMES} FROM {_MATCHED_SALES}"

BOOKS_NEVER_SOLD = "SELECT * FROM books ANTI JOIN book_sales USING (title)"

SALES_WITHOUT_BOOK = """
SELECT title, count(*) AS sale_count, sum(price)::BIGINT AS revenue
FROM book_sales ANTI JOIN books USING (title) GROUP BY title
"""

TITLE_JOIN_FANOUT = """
SELECT title, book_rows, sale_rows, genre_count, (book_rows - 1) * sale_rows AS surplus_pairs
FROM (SELECT title, count(*) AS book_rows, count(DISTINCT [genre]) AS genre_count
      FROM books GROUP BY title)
JOIN (SELECT title, count(*) AS sale_rows FROM book_sales GROUP BY title) USING (title)
WHERE book_rows > 1
"""

SALES_TITLE_REPAIR = suggestions_sql(
    "book_sales", "books", "title", "sale_count", "book_title"
)

SALES_ASSIGN_IDS = f"""
SELECT row_number() OVER (
           ORDER BY {_SALE_DAY} NULLS LAST, {nulls_first("title", "place", "price", "sale_date")}
       ) AS sale_id, *
FROM book_sales
"""

GENRE_MONTHLY_REVENUE = f"""
WITH months AS (
    SELECT genre, date_trunc('month', {_SALE_DAY})::DATE AS month_start,
           count(*) AS sale_count, sum(price)::BIGINT AS revenue
    FROM book_sales JOIN (SELECT DISTINCT title, genre FROM books) USING (title)
    WHERE price IS NOT NULL AND month_start IS NOT NULL
    GROUP BY ALL
)
SELECT this.*, this.revenue - earlier.revenue AS revenue_change,
       (sum(this.revenue) OVER (PARTITION BY this.genre ORDER BY this.month_start))::BIGINT
           AS running_revenue
FROM months this LEFT JOIN months earlier
  ON earlier.genre IS NOT DISTINCT FROM this.genre
 AND earlier.month_start + INTERVAL 1 MONTH = this.month_start
"""

PLACE_TOP_TITLES = f"""
SELECT place, row_number() OVER (PARTITION BY place ORDER BY sum(price) DESC, title) AS rank_no,
       title, count(*) AS sale_count, sum(price)::BIGINT AS revenue
FROM {_MATCHED_SALES} WHERE price IS NOT NULL
GROUP BY place, title QUALIFY rank_no <= 10
"""

AUTHOR_SALES_SUMMARY = """
WITH written AS (
    SELECT author, count(*) AS book_rows, count(DISTINCT title) AS title_count,
           avg(rating) AS avg_rating
    FROM books GROUP BY author
),
sold AS (
    SELECT author, count(sale.title) AS sale_count, coalesce(sum(price), 0)::BIGINT AS revenue,
           count(DISTINCT place) AS place_count
    FROM (SELECT DISTINCT author, title FROM books) LEFT JOIN book_sales sale USING (title)
    GROUP BY author
)
SELECT written.*, sale_count, revenue, place_count
FROM written JOIN sold ON written.author IS NOT DISTINCT FROM sold.author
"""

SALE_PRICE_OUTLIERS = """
SELECT *, median(price::DOUBLE) OVER (PARTITION BY title) AS median_price
FROM book_sales WHERE title IS NOT NULL AND price IS NOT NULL
QUALIFY price > 10 * median_price OR 10 * price < median_price
"""

APPROX_GENRE_PRICE_QUANTILES = f"""
SELECT genre, percent_point, len(prices) AS sale_count,
       prices[(len(prices) * percent_point + 99) // 100] AS price
FROM (SELECT genre, list(price ORDER BY price) AS prices,
             unnest([25, 50, 75, 90, 99]::BIGINT[]) AS percent_point
      FROM {_BOOKS_JOIN_SALES} WHERE price IS NOT NULL GROUP BY genre)
"""

JOIN_PROJECT = f"SELECT title, price, place, isbn FROM {_BOOKS_JOIN_SALES}"

JOIN_GROUP_AVG_COUNT = f"""
SELECT author, avg(price) AS avg_price, count(price) AS sale_count FROM {_BOOKS_JOIN_SALES} GROUP BY author
"""

JOIN_EXTREMES = f"SELECT place, {_PRICE_EXTREMES} FROM {_MATCHED_SALES} GROUP BY place"

PROJECT_COLUMNS = "SELECT place, title, price FROM book_sales"

GLOBAL_STATS = f"SELECT {stats_sql('price', 'price', 'BIGINT')} FROM book_sales"

FREQUENCY_RANKED = """
SELECT row_number() OVER (ORDER BY count(*) DESC, title NULLS FIRST) AS rank_no,
       title, count(*) AS frequency
FROM book_sales GROUP BY title
"""

PARSE_US_DATE = f"""
SELECT sale_date, count(*) AS frequency, {_SALE_DAY} AS sale_day FROM book_sales GROUP BY sale_date
"""

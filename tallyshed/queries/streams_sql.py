"""DuckDB SQL for the expected output of the streaming jobs after all input is processed."""

from tallyshed.queries.change_log_sql import PRODUCTS_APPLY_CHANGES
from tallyshed.queries.products_sql import PRODUCTS_TOP_UPDATED
from tallyshed.queries.support_sql import us_date_sql

STREAM_APPLY_CHANGES = PRODUCTS_APPLY_CHANGES

STREAM_TOP_UPDATED_PRODUCTS = PRODUCTS_TOP_UPDATED

STREAM_GENRE_PRICE_AND_SALES = """
SELECT genre, count(price) AS sale_count, avg(price) AS avg_price,
       min(price) AS min_price, max(price) AS max_price
FROM books JOIN book_sales USING (title) GROUP BY genre
"""

STREAM_DAILY_PLACE_SALES = f"""
SELECT place, {us_date_sql("sale_date")} AS sale_day, count(*) AS sale_count,
       sum(price)::BIGINT AS revenue
FROM book_sales WHERE sale_day IS NOT NULL GROUP BY ALL
"""

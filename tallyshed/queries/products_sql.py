"""DuckDB SQL equivalents of the product reports."""

from tallyshed.queries.change_log_sql import build_change_ctes
from tallyshed.queries.support_sql import stats_sql, top_k_sql

_SELECT_PRICE_STATS = (
    f"SELECT category, {stats_sql('price', 'price')}, count(*) AS product_count"
)
_SELECT_QUANTITY_STATS = f"SELECT category, {stats_sql('quantity', 'quantity', 'BIGINT')}, count(*) product_count"
_EXPENSIVE_LOW_STOCK_TEMPLATE = """
SELECT product_id, product_name, price, quantity FROM {} WHERE price > 50000 AND quantity < 50
"""
_ORDER_BY_UPDATES = "update_counter DESC, product_id"
_ORDER_BY_VIEWS = "view_count DESC NULLS LAST, product_id"

PRODUCTS_TOP_UPDATED = build_change_ctes() + top_k_sql(
    "(SELECT product_id, product_name, update_counter FROM final)",
    _ORDER_BY_UPDATES,
    10,
)

PRODUCTS_PRICE_BY_CATEGORY = (
    f"{build_change_ctes()} {_SELECT_PRICE_STATS} FROM final GROUP BY category"
)

PRODUCTS_QUANTITY_BY_CATEGORY = (
    f"{build_change_ctes()} {_SELECT_QUANTITY_STATS} FROM final GROUP BY category"
)

PRODUCTS_DEAR_LOW_STOCK = build_change_ctes() + _EXPENSIVE_LOW_STOCK_TEMPLATE.format(
    "final"
)

INVENTORY_VALUE_ROLLUP = f"""{build_change_ctes()}
SELECT CASE grouping(category, from_city) WHEN 0 THEN 'city' WHEN 1 THEN 'category'
            ELSE 'total' END AS grain,
       category, from_city, count(*) AS product_count, coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(price * quantity), 0) AS stock_value
FROM final WHERE is_available AND price > 0 AND quantity > 0
GROUP BY ROLLUP (category, from_city)
"""

FILTER_CONJUNCTION = _EXPENSIVE_LOW_STOCK_TEMPLATE.format("products")

GROUP_STATS_REAL = f"{_SELECT_PRICE_STATS} FROM products GROUP BY category"

GROUP_STATS_INTEGER = f"{_SELECT_QUANTITY_STATS} FROM products GROUP BY category"

GROUP_COUNT = (
    "SELECT count(*) AS product_count, from_city FROM products GROUP BY from_city"
)

TOP_K_DESC = top_k_sql("products", _ORDER_BY_VIEWS, 76)

FILTERED_TOP_K_DESC = top_k_sql("products WHERE NOT is_available", _ORDER_BY_VIEWS, 76)

TOP_UPDATED = build_change_ctes() + top_k_sql("final", _ORDER_BY_UPDATES, 10)

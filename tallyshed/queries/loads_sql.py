"""DuckDB SQL equivalents of the load queries for text and JSON deliveries."""

from tallyshed.queries.inspection_sql import (
    DEFAULT_MISSING,
    SCAN_CSV_BY_NAME,
    SCAN_JSON_ARRAY,
    SCAN_KV_BLOCKS,
)
from tallyshed.queries.support_sql import integer_sql, real_sql

_LOAD_ROW_NUMBER = "row_number() OVER (ORDER BY file_id, record_no)"

PRODUCTS_LOAD = f"""
SELECT {_LOAD_ROW_NUMBER} AS product_id, * EXCLUDE (file_id, record_no), 0::BIGINT AS update_counter
FROM ({DEFAULT_MISSING}) WHERE price IS NOT NULL AND quantity IS NOT NULL AND view_count IS NOT NULL
"""

PRODUCTS_REJECTS = f"""
WITH blocks AS ({SCAN_KV_BLOCKS})
SELECT file_id, record_no, field_name, raw_value
FROM blocks UNPIVOT (raw_value FOR field_name IN (price, quantity, view_count AS views))
WHERE if(field_name = 'price', {real_sql("raw_value")}, {integer_sql("raw_value")}) IS NULL
"""

CHANGES_LOAD = f"SELECT {_LOAD_ROW_NUMBER} AS seq, * FROM ({SCAN_CSV_BY_NAME})"

CAR_MODELS_LOAD = f"""
SELECT file_id, record_no, dense_rank() OVER (ORDER BY maker_name NULLS FIRST) AS maker_id,
       maker_name, model_name, sales AS sales_in_thousands, resale AS year_resale_value
FROM (SELECT *, {real_sql("sales_in_thousands")} AS sales, {real_sql("year_resale_value")} AS resale
      FROM ({SCAN_JSON_ARRAY})
      WHERE (sales IS NOT NULL OR coalesce(sales_in_thousands, '') = '')
        AND (resale IS NOT NULL OR coalesce(year_resale_value, '') = ''))
"""

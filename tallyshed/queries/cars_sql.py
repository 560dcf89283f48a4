"""DuckDB SQL equivalents of the car reports."""

from tallyshed.queries.inspection_sql import SCAN_JSON_ARRAY
from tallyshed.queries.support_sql import nulls_first, top_k_sql

_IS_DETAIL = "price_in_thousands IS NOT NULL AND engine_size IS NOT NULL"
_MODELS_JOIN_MAKERS = "car_models JOIN car_makers USING (maker_id)"

CAR_DETAILS = f"""
SELECT car_id, vehicle_type, price_in_thousands, engine_size, horsepower::DOUBLE AS horsepower
FROM car_specs WHERE {_IS_DETAIL}
"""

CARS_BEST_SELLERS = "SELECT * FROM car_models WHERE sales_in_thousands > 200"

CARS_TOP_PRICED = top_k_sql(f"({CAR_DETAILS})", "price_in_thousands DESC, car_id", 5)

CARS_COUNT_BY_TYPE = (
    f"SELECT count(*) AS car_count, vehicle_type FROM ({CAR_DETAILS}) GROUP BY 2"
)

CARS_LARGEST_ENGINE = (
    f"FROM ({CAR_DETAILS}) QUALIFY engine_size = max(engine_size) OVER ()"
)

CARS_LONG_BODIES = """
SELECT car_id, wheelbase, body_width, body_length, curb_weight
FROM car_specs WHERE body_length > 180
"""

MAKER_AVERAGE_SALES = f"""
SELECT maker_name, avg(sales_in_thousands) AS avg_sales_in_thousands FROM {_MODELS_JOIN_MAKERS} GROUP BY 1
"""

MAKER_TOP_MODELS = f"""
SELECT maker_name,
       row_number() OVER (PARTITION BY maker_name ORDER BY units DESC, model_name NULLS FIRST)
           AS rank_no,
       model_name, units, units / nullif(sum(units) OVER (PARTITION BY maker_name), 0) maker_share
FROM (SELECT maker_name, model_name, sum(round(sales_in_thousands * 1000)::BIGINT)::BIGINT AS units
      FROM {_MODELS_JOIN_MAKERS} WHERE sales_in_thousands IS NOT NULL GROUP BY ALL)
QUALIFY rank_no <= 5
"""

MODELS_WITHOUT_MAKER = """
SELECT maker_id, count(*) AS model_count, sum(sales_in_thousands) AS sales_in_thousands
FROM car_models ANTI JOIN car_makers USING (maker_id) GROUP BY maker_id
"""

CAR_SPECS_SPLIT = f"""
SELECT car_id, detail.car_id IS NOT NULL AS in_details, detail.* EXCLUDE (car_id),
       wheelbase, body_width, body_length, curb_weight,
       fuel_capacity, fuel_efficiency, latest_launch, power_perf_factor
FROM car_specs LEFT JOIN ({CAR_DETAILS}) detail USING (car_id)
"""

MAKER_ID_LOOKUP = f"""
SELECT file_id, record_no, model.maker_name, min(maker_id) AS maker_id
FROM ({SCAN_JSON_ARRAY}) model
LEFT JOIN car_makers ON car_makers.maker_name IS NOT DISTINCT FROM model.maker_name
GROUP BY ALL
"""

MAKER_DIMENSION_EXTEND = f"""
SELECT *, false AS is_new FROM car_makers
UNION ALL
SELECT (SELECT coalesce(max(maker_id), 0) FROM car_makers)
           + row_number() OVER (ORDER BY maker_name NULLS FIRST), maker_name, true
FROM (SELECT maker_name FROM ({SCAN_JSON_ARRAY}) EXCEPT SELECT maker_name FROM car_makers)
"""

JOIN_DIMENSION_AVG = f"""
SELECT maker_name, avg(year_resale_value) AS avg_year_resale_value FROM {_MODELS_JOIN_MAKERS} GROUP BY 1
"""

RELABEL_COLUMNS = """
SELECT maker_id AS "Manufacturer_id", model_name AS "Model",
       sales_in_thousands AS "Sales_in_thousands", year_resale_value AS "__year_resale_value"
FROM car_models
"""

ASSIGN_ROW_IDS = f"""
SELECT row_number() OVER (ORDER BY
           {nulls_first("maker_id", "model_name", "sales_in_thousands", "year_resale_value")}
       ) AS model_id, *
FROM car_models
"""

SPLIT_WIDE_TABLE = f"""
SELECT 'detail' AS target_table, car_id,
       2 + (vehicle_type IS NOT NULL)::BIGINT + (horsepower IS NOT NULL)::BIGINT AS value_count
FROM car_specs WHERE {_IS_DETAIL}
UNION ALL
SELECT 'dimension', car_id, list_count([wheelbase, body_width, body_length, curb_weight])
FROM car_specs
UNION ALL
SELECT 'performance', car_id, (latest_launch IS NOT NULL)::BIGINT
           + list_count([fuel_capacity, fuel_efficiency, power_perf_factor])
FROM car_specs
"""

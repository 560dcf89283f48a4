"""DuckDB SQL for the expected results of the storage queries."""

from tallyshed.queries.cars_sql import CAR_DETAILS
from tallyshed.queries.support_sql import stats_sql

CREATE_TABLE = "SELECT * REPLACE (0::BIGINT AS update_counter) FROM products"

REPLACE_TABLE = CAR_DETAILS

WRITE_JSON_RECORDS = "SELECT * FROM books"

WRITE_JSON_TUPLES = "SELECT * FROM car_specs"

WRITE_JSON_OBJECT = f"SELECT {stats_sql('page_count', 'pages', 'BIGINT')} FROM books"

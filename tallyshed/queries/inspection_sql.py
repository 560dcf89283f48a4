"""DuckDB SQL for inspecting text and JSON deliveries. DuckDB cannot decode the binary formats."""

from tallyshed.queries.support_sql import integer_sql, real_sql, strip


def split_records(table: str, file_kind: str, delimiter_pattern: str) -> str:
    """Build SQL to split `file_kind` files into non-blank (file_id, record_no, record) rows."""
    return rf"""(
    SELECT file_id, generate_subscripts(records, 1) AS record_no, unnest(records) AS record
    FROM (SELECT file_id, [piece FOR piece IN regexp_split_to_array(decode(payload), '{delimiter_pattern}')
                           IF regexp_matches(piece, '\S')] AS records
          FROM {table} WHERE file_kind = '{file_kind}'))"""


def split_kv_blocks(table: str) -> str:
    """Build SQL to split a delivery into key-value blocks."""
    return split_records(table, "blocks", r"(?m)^=====\r?$")


def extract_block_value(key: str) -> str:
    """Build SQL to extract the value of `key` from a block, or null if the key is missing."""
    line_expr = f"[line FOR line IN string_split(record, chr(10)) IF starts_with(line, '{key}::')][1]"
    return strip(f"string_split({line_expr}, '::')[2]")


def parse_csv_records(table: str) -> str:
    """Build SQL to parse a delivery's CSV files into (file_id, header, record_no, fields) rows."""
    field_pattern = r'(?:"(?:[^"]|"")*"|[^,\r\n]*)'
    return rf"""(
    SELECT file_id, records[1] AS header, generate_subscripts(records[2:], 1) AS record_no,
           unnest(records[2:]) AS fields
    FROM (SELECT file_id, [
              [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
               FOR field IN regexp_extract_all(line || ',', '({field_pattern}),', 1)]
              FOR line IN regexp_extract_all(decode(payload), '{field_pattern}(?:,{field_pattern})*') IF line <> ''
          ] AS records
          FROM {table} WHERE file_kind = 'csv'))"""


_LINES = f"""(
    SELECT file_id, record_no, string_split({strip("record")}, '  ') AS fields
    FROM {split_records("song_files", "lines", chr(10))})"""

JSON_FILES = """(
    SELECT file_id, objects,
           coalesce(json_type(content) = 'ARRAY'
                    AND len([o FOR o IN objects IF json_type(o) = 'OBJECT']) = len(objects),
                    false) AS readable
    FROM (SELECT file_id, try(json(decode(payload))) AS content, content -> '$[*]' AS objects
          FROM car_files WHERE file_kind = 'json'))"""

SCAN_DELIMITED_TEXT = f"""
SELECT file_id, record_no, fields[1] AS artist, fields[2] AS song, fields[3] AS duration_ms,
       fields[4] AS release_year, fields[5] AS tempo, fields[6] AS genre,
       fields[7] AS instrumentalness, fields[8] AS is_explicit, fields[9] AS loudness
FROM {_LINES} WHERE len(fields) = 9
"""

SPLIT_FIELDS = f"""
SELECT file_id, record_no, len(fields) AS field_count, fields[1] AS first_field,
       fields[-1] AS last_field
FROM {_LINES}
"""

SCAN_KV_BLOCKS = f"""
SELECT file_id, record_no, {extract_block_value("name")} AS product_name, {extract_block_value("price")} AS price,
       {extract_block_value("quantity")} AS quantity, {extract_block_value("category")} AS category,
       {extract_block_value("fromCity")} AS from_city, {extract_block_value("isAvailable")} AS is_available,
       {extract_block_value("views")} AS view_count
FROM {split_kv_blocks("product_files")}
"""

EXTRACT_KV = f"""
SELECT file_id, record_no, {extract_block_value("name")} AS product_name,
       {extract_block_value("remark")} AS field_value
FROM {split_kv_blocks("product_files")}
"""

DEFAULT_MISSING = f"""
SELECT file_id, record_no, coalesce(product_name, 'Unknown') AS product_name,
       {real_sql("coalesce(price, '0')")} AS price, {integer_sql("coalesce(quantity, '0')")} AS quantity,
       category, coalesce(from_city, 'Unknown') AS from_city,
       coalesce(is_available = 'True', false) AS is_available,
       {integer_sql("coalesce(view_count, '0')")} AS view_count
FROM ({SCAN_KV_BLOCKS})
"""

PARSE_BOOL_EXACT = f"""
SELECT is_available AS spelling, count(*) AS frequency,
       coalesce(is_available = 'True', false) AS flag
FROM ({SCAN_KV_BLOCKS}) GROUP BY is_available
"""

SCAN_CSV_BY_NAME = f"""
SELECT file_id, record_no, coalesce(fields[list_position(header, 'name')], '') AS product_name,
       coalesce(fields[list_position(header, 'method')], '') AS change_method,
       coalesce(fields[list_position(header, 'param')], '') AS param
FROM {parse_csv_records("product_files")} WHERE list_has_all(header, ['name', 'method'])
"""

SCAN_CSV_BY_POSITION = f"""
SELECT file_id, record_no, fields[1] AS vehicle_type, fields[2] AS price_in_thousands,
       fields[3] AS engine_size, fields[4] AS horsepower, fields[5] AS wheelbase,
       fields[6] AS body_width, fields[7] AS body_length, fields[8] AS curb_weight,
       fields[9] AS fuel_capacity, fields[10] AS fuel_efficiency, fields[11] AS latest_launch,
       fields[12] AS power_perf_factor
FROM {parse_csv_records("car_files")} WHERE len(fields) >= 12
"""

FILTER_REQUIRED = f"""
SELECT file_id, record_no, vehicle_type, price_in_thousands, engine_size
FROM ({SCAN_CSV_BY_POSITION}) WHERE price_in_thousands <> '' AND engine_size <> ''
"""

SCAN_JSON_ARRAY = f"""
SELECT file_id, record_no, model ->> 'Manufacturer' AS maker_name, model ->> 'Model' AS model_name,
       model ->> 'Sales_in_thousands' AS sales_in_thousands,
       model ->> '__year_resale_value' AS year_resale_value
FROM (SELECT file_id, generate_subscripts(objects, 1) AS record_no, unnest(objects) AS model
      FROM {JSON_FILES} WHERE readable)
"""

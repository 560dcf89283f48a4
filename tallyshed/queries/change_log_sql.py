"""DuckDB SQL equivalents of the change log queries, replaying each product's changes in order."""

from tallyshed.queries.support_sql import integer_sql, real_sql, suggestions_sql

_IS_PRICE_CHANGE = "change_method IN ('price_percent', 'price_abs')"
_IS_QUANTITY_CHANGE = "change_method IN ('quantity_add', 'quantity_sub')"
_IS_AVAILABILITY_CHANGE = "change_method = 'available'"


def _apply_price_steps(price_expr: str, steps_expr: str) -> str:
    return f"""list_reduce(list_prepend([{price_expr}, 0], {steps_expr}),
        lambda state, step: [state[1] * step[1] + step[2], 0])[1]"""


def build_change_ctes(log_source: str = "product_changes") -> str:
    """Build CTEs for validation (`judged`), valid `changes`, `net` changes and `final` products."""
    return f"""
WITH parsed AS (SELECT *, {real_sql("param")} AS amount FROM {log_source}),
judged AS (
    SELECT *,
        if(change_method = 'price_percent', [1 + amount, 0], [1, amount]) AS step,
        try_cast(if(change_method = 'quantity_sub', -amount, amount) AS BIGINT) AS delta,
        if(lower(param) IN ('true', 'false'), lower(param) = 'true', amount <> 0) AS flag,
        CASE WHEN change_method = 'remove' THEN NULL
             WHEN ({_IS_PRICE_CHANGE} OR {_IS_QUANTITY_CHANGE} OR {_IS_AVAILABILITY_CHANGE}) IS NOT TRUE THEN 'unknown_method'
             WHEN coalesce(param, '') = '' OR ({_IS_PRICE_CHANGE} AND amount IS NOT NULL)
               OR ({_IS_QUANTITY_CHANGE} AND abs(amount) = abs(delta))
               OR ({_IS_AVAILABILITY_CHANGE} AND flag IS NOT NULL) THEN NULL
             ELSE 'bad_param' END AS fault
    FROM parsed
),
changes AS (SELECT * FROM judged WHERE fault IS NULL AND product_name IS NOT NULL),
net AS (
    SELECT product_name, count(*) AS updates,
           min(seq) FILTER (change_method = 'remove') AS removed_at,
           coalesce(list(step ORDER BY seq) FILTER ({_IS_PRICE_CHANGE}), []) AS steps,
           if(bool_or({_IS_QUANTITY_CHANGE} AND delta IS NULL), NULL,
              coalesce(sum(delta) FILTER ({_IS_QUANTITY_CHANGE}), 0))::BIGINT AS units,
           bool_or({_IS_AVAILABILITY_CHANGE}) AS sets_flag,
           last(flag ORDER BY seq) FILTER ({_IS_AVAILABILITY_CHANGE}) AS last_flag
    FROM changes GROUP BY product_name
),
history AS (
    SELECT products.*, changes.* EXCLUDE (product_name)
    FROM products JOIN changes USING (product_name) JOIN net USING (product_name)
    WHERE removed_at IS NULL OR seq < removed_at
),
final AS (
    SELECT products.* REPLACE (
        if(updates IS NULL, price, {_apply_price_steps("price", "steps")}) AS price,
        if(updates IS NULL, quantity, quantity + units) AS quantity,
        if(sets_flag, last_flag, is_available) AS is_available,
        update_counter + coalesce(updates, 0) AS update_counter)
    FROM products LEFT JOIN net USING (product_name) WHERE removed_at IS NULL
)"""


def _build_single_method_query(method: str, column: str) -> str:
    log_source = f"product_changes WHERE change_method = '{method}'"
    return f"{build_change_ctes(log_source)} SELECT product_id, {column}, update_counter FROM final"


PRODUCTS_APPLY_CHANGES = f"{build_change_ctes()} SELECT * FROM final"

APPLY_CHANGE_LOG = PRODUCTS_APPLY_CHANGES

PRODUCTS_APPLY_COMPACTED = PRODUCTS_APPLY_CHANGES

_UP_TO_BATCH = """product_changes
QUALIFY 4 * (row_number() OVER (ORDER BY seq) - 1) // count(*) OVER () < {}"""

PRODUCTS_SNAPSHOT_VERSIONS = " UNION ALL ".join(
    f"""({build_change_ctes(_UP_TO_BATCH.format(version))}
SELECT {version}::BIGINT AS version_no, product_id, price, quantity, is_available, update_counter
FROM final)""" for version in (1, 2, 3, 4)
)

PRODUCTS_CHANGE_FEED = f"""{build_change_ctes()}
SELECT product_id, if(final.product_id IS NULL, 'deleted', 'updated') AS change_kind,
       products.price AS old_price, final.price AS new_price,
       products.quantity AS old_quantity, final.quantity AS new_quantity,
       products.is_available AS old_available, final.is_available AS new_available
FROM products LEFT JOIN final USING (product_id)
WHERE products.update_counter IS DISTINCT FROM final.update_counter
"""

CHANGE_LOG_COMPACT = f"""{build_change_ctes()}
SELECT product_name, false AS removed, updates AS update_count,
       if({_apply_price_steps("0", "steps")} IS NULL, NULL,
          {_apply_price_steps("1", "[[step[1], 0] FOR step IN steps]")}) AS price_factor,
       {_apply_price_steps("0", "steps")} AS price_offset,
       units AS quantity_delta, sets_flag AS sets_available, last_flag AS is_available
FROM net WHERE removed_at IS NULL
UNION ALL BY NAME
SELECT product_name, true AS removed FROM net WHERE removed_at IS NOT NULL
"""

CHANGE_LOG_AUDIT = f"""{build_change_ctes()}
SELECT change_method, outcome, count(*) AS change_count, min(seq) AS first_seq,
       sum(if(outcome = 'applied', matches, 0))::BIGINT AS rows_touched
FROM (
    SELECT *, coalesce(fault, CASE WHEN matches IS NULL THEN 'no_product'
                                   WHEN removed_at < seq THEN 'after_remove'
                                   ELSE 'applied' END) AS outcome
    FROM judged LEFT JOIN net USING (product_name)
    LEFT JOIN (SELECT product_name, count(*) AS matches FROM products GROUP BY 1)
        USING (product_name)
) GROUP BY ALL
"""

CHANGE_NAME_REPAIR = suggestions_sql(
    "product_changes", "products", "product_name", "change_count", "stocked_name"
)

PRODUCT_PRICE_HISTORY = f"""{build_change_ctes()},
paths AS (
    SELECT product_id, list(seq ORDER BY seq) AS seqs, list(change_method ORDER BY seq) AS methods,
           list_reduce(list_prepend([price], list(step ORDER BY seq)),
               lambda past, step: list_append(past, past[-1] * step[1] + step[2])) AS prices
    FROM history WHERE {_IS_PRICE_CHANGE} GROUP BY product_id, price
)
SELECT product_id, unnest(seqs) AS seq, unnest(methods) AS change_method,
       unnest(prices[:-2]) AS old_price, unnest(prices[2:]) AS new_price
FROM paths
"""

PRODUCT_STOCK_SHORTFALLS = f"""{build_change_ctes()},
levels AS (
    SELECT product_id, seq, (quantity + sum(delta) OVER so_far)::BIGINT AS level
    FROM history WHERE {_IS_QUANTITY_CHANGE}
    WINDOW so_far AS (PARTITION BY product_id ORDER BY seq)
    QUALIFY count(delta) OVER so_far = count(*) OVER so_far
)
SELECT product_id, min(seq) AS first_seq, min(level) AS lowest_quantity, count(*) AS shortfall_count
FROM levels WHERE level < 0 GROUP BY product_id
"""

PRODUCT_AVAILABILITY_PERIODS = f"""{build_change_ctes()},
starts AS (
    SELECT * FROM (
        SELECT product_id, product_name, is_available, NULL::BIGINT AS from_seq FROM products
        UNION ALL
        SELECT product_id, product_name, flag, seq FROM history WHERE {_IS_AVAILABILITY_CHANGE}
    )
    QUALIFY from_seq IS NULL OR is_available IS DISTINCT FROM
        lag(is_available) OVER (PARTITION BY product_id ORDER BY from_seq NULLS FIRST)
)
SELECT product_id, row_number() OVER periods AS period_no, is_available, from_seq,
       coalesce(lead(from_seq) OVER periods, removed_at) AS to_seq
FROM starts LEFT JOIN net USING (product_name)
WINDOW periods AS (PARTITION BY product_id ORDER BY from_seq NULLS FIRST)
"""

COUNT_UPDATES = (
    f"{build_change_ctes()} SELECT product_id, product_name, update_counter FROM final"
)

CHANGE_AVAILABLE = _build_single_method_query("available", "is_available")

CHANGE_PRICE_PERCENT = _build_single_method_query("price_percent", "price")

CHANGE_PRICE_ABS = _build_single_method_query("price_abs", "price")

CHANGE_QUANTITY_ADD = _build_single_method_query("quantity_add", "quantity")

CHANGE_QUANTITY_SUB = _build_single_method_query("quantity_sub", "quantity")

CHANGE_REMOVE = _build_single_method_query("remove", "product_name")

CAST_NUMERIC = f"""
SELECT seq, param, {integer_sql("param")} AS as_integer, {real_sql("param")} AS as_real
FROM product_changes
"""

LOOKUP_KEY = """
SELECT seq, product_name, min(product_id) AS product_id
FROM product_changes LEFT JOIN products USING (product_name) GROUP BY ALL
"""

"""DuckDB SQL equivalents of the plans in `plans.warehouse`."""

from tillhouse.plans import experiments_sql, ingestion_sql, sales_sql
from tillhouse.plans.common_sql import (
    BUYER_COUNT,
    CUSTOMER_ORDERS,
    LATEST_MESSAGES,
    MONTH,
    MONTH_NO,
    RETURNED,
    RETURN_COUNT,
    REVENUE,
    round_half_even,
    divide_half_up,
    month_label_sql,
)
from tillhouse.schemas import ORDER, STRING

_CSV_FIELD_PATTERN = r'("(?:[^"]|"")*"|[^",\r\n][^,\r\n]*|)'
_TYPE_PATTERNS = {
    "int": r"[+-]?\d+",
    "bigint": r"[+-]?\d+",
    "double": r"[-+.eE\d]+",
    "date": r"\d\d\d\d-\d\d-\d\d",
}


def _cast_field(position: int, sql_type: str) -> str:
    if sql_type == "string":
        return f"f[{position}]"
    matches_pattern = f"regexp_full_match(f[{position}], '{_TYPE_PATTERNS[sql_type]}')"
    return f"if({matches_pattern}, try_cast(f[{position}] AS {sql_type}), NULL)"


_TYPED_FIELDS = ", ".join(
    f"{_cast_field(position, field.dataType.simpleString())} AS {field.name}"
    for position, field in enumerate(ORDER, 1)
)
_HAS_CAST_FAILURE = " OR ".join(
    f"(f[{position}] IS NOT NULL AND {field.name} IS NULL)"
    for position, field in enumerate(ORDER, 1)
    if field.dataType != STRING
)
_ORDER_COLUMNS = ", ".join(ORDER.names)

_VALIDATED_LINES = f"""(
    WITH split AS (
        SELECT *, list_transform(
            regexp_extract_all(line || ',', '{_CSV_FIELD_PATTERN},', 1),
            lambda x: nullif(if(starts_with(x, '"'), replace(x[2:-2], '""', '"'), x), '')
        ) AS f
        FROM order_csv WHERE line_no <> 1
    ),
    parsed AS (
        SELECT *, CASE
            WHEN NOT regexp_full_match(line || ',', '({_CSV_FIELD_PATTERN},){{20}}') THEN 'malformed'
            WHEN {_HAS_CAST_FAILURE} THEN 'bad_value'
            WHEN order_id IS NULL OR order_date IS NULL OR amount IS NULL THEN 'missing_required'
        END AS fault
        FROM (SELECT *, {_TYPED_FIELDS} FROM split)
    )
    SELECT *, max(line_id) FILTER (fault IS NULL) OVER (PARTITION BY order_id) AS last_sound,
           coalesce(fault, if(line_id < last_sound, 'superseded', NULL)) AS reason
    FROM parsed
)"""

READ_STAGED_ORDERS = f"""
SELECT line_id, {_ORDER_COLUMNS} FROM {_VALIDATED_LINES}
WHERE coalesce(fault, '') NOT IN ('malformed', 'bad_value')
"""

QUARANTINE_ORDER_CSV = f"""
SELECT line_id, file_name, line_no, line, reason FROM {_VALIDATED_LINES} WHERE reason IS NOT NULL
"""


def _count_orphans(column: str, parent_keys_query: str) -> str:
    return f"count({column}) FILTER ({column} NOT IN ({parent_keys_query}))"


_ORPHAN_PRODUCT_COUNT = _count_orphans("product_id", "SELECT id FROM product_snapshot")
_ORPHAN_CUSTOMER_COUNT = _count_orphans(
    "customer_id", f"SELECT customer_id FROM {CUSTOMER_ORDERS}"
)
_HAS_PRICE = "product_id IN (SELECT id FROM product_snapshot WHERE price IS NOT NULL)"
_CONSTRAINT_RULES = [
    ("order_feed", "duplicate_key", "count(order_id) - count(DISTINCT order_id)"),
    ("order_feed", "null_order_id", "count(*) - count(order_id)"),
    ("order_feed", "null_order_date", "count(*) - count(order_date)"),
    ("order_feed", "null_amount", f"count(*) - count(*) FILTER ({_HAS_PRICE})"),
    ("order_feed", "orphan_product", _ORPHAN_PRODUCT_COUNT),
    ("order_feed", "orphan_customer", _ORPHAN_CUSTOMER_COUNT),
    ("order_history", "duplicate_key", "count(order_id) - count(DISTINCT order_id)"),
    ("order_history", "orphan_product", _ORPHAN_PRODUCT_COUNT),
    ("order_history", "null_order_date", "count(*) - count(order_date)"),
    ("order_history", "null_amount", "count(*) - count(amount)"),
    ("product_snapshot", "duplicate_key", "count(id) - count(DISTINCT id)"),
    ("product_snapshot", "null_title", "count(*) - count(title)"),
]
_VIOLATIONS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{rule}' AS rule_name, {count_expr} AS violations FROM {table}"
    for table, rule, count_expr in _CONSTRAINT_RULES
)

CHECK_CONSTRAINTS = f"""
SELECT *, violations > 0 AND rule_name NOT LIKE 'orphan%' AS blocking FROM ({_VIOLATIONS})
"""

CONFORM_SCHEMA = ingestion_sql.fact_layout_sql("order_history")

LOAD_DIM_PRODUCTS = (
    f"SELECT * FROM ({ingestion_sql.SAVED_PRODUCTS}) WHERE product_name IS NOT NULL"
)

LOAD_FACT_ORDERS = ingestion_sql.fact_layout_sql(
    f"(SELECT {_ORDER_COLUMNS} FROM {_VALIDATED_LINES} WHERE reason IS NULL)"
)

_FIRST_ATTRIBUTES = ", ".join(
    f"first({name} ORDER BY order_id) FILTER ({name} IS NOT NULL) AS {name}"
    for name in ("age_group", "city", "state", "zone", "tier")
)

BUILD_DIM_CUSTOMERS = f"""
SELECT customer_id, {_FIRST_ATTRIBUTES}, min(order_date) AS first_order_date,
       max(order_date) AS last_order_date, count(*) AS total_orders,
       sum(amount)::DOUBLE AS total_spend
FROM {CUSTOMER_ORDERS} GROUP BY 1
"""

_REVENUE_CRORES = divide_half_up("sum(amount)", "10000000")

LOAD_WAREHOUSE = f"""
WITH products AS ({LOAD_DIM_PRODUCTS})
SELECT (SELECT count(*) FROM products) AS product_count, {BUYER_COUNT} AS customer_count,
       count(*) AS total_orders, {REVENUE} AS total_revenue, {_REVENUE_CRORES} AS revenue_crore,
       count(DISTINCT category) AS categories, min(order_date) AS first_date,
       max(order_date) AS last_date,
       {_count_orphans("product_id", "SELECT product_id FROM products")} AS orphan_orders, 7 AS view_count
FROM ({LOAD_FACT_ORDERS})
"""

BUILD_WAREHOUSE = f"""
SELECT month, count(*) AS total_orders, {REVENUE} AS total_revenue, {RETURN_COUNT} AS total_returns,
       {BUYER_COUNT} AS unique_customers, count(DISTINCT category) AS categories
FROM ({ingestion_sql.EXTRACTED_ORDERS}) WHERE order_date IS NOT NULL AND amount IS NOT NULL
GROUP BY 1
"""

VERIFY_LOAD = f"""
SELECT count(*) AS total_orders, {_REVENUE_CRORES} AS revenue_crore, {BUYER_COUNT} AS unique_customers,
       count(DISTINCT category) AS categories,
       min(order_date) || ' → ' || max(order_date) AS date_range, count(*) = 0 AS is_empty
FROM order_history
"""

MERGE_ORDER_FEED = f"""
WITH incoming AS ({ingestion_sql.ENRICH_ORDERS}),
merged AS (
    SELECT order_id, h.customer_id, h.product_id, h.order_date, h.amount,
           coalesce(i.status, h.status) AS status,
           coalesce(i.delivery_days, h.delivery_days) AS delivery_days,
           if(coalesce(i.status, h.status) IS DISTINCT FROM h.status
              OR coalesce(i.delivery_days, h.delivery_days) IS DISTINCT FROM h.delivery_days,
              'updated', 'unchanged') AS change_kind
    FROM order_history h LEFT JOIN incoming i USING (order_id)
    UNION ALL
    SELECT order_id, customer_id, product_id, order_date, amount, status, delivery_days, 'inserted'
    FROM incoming ANTI JOIN order_history USING (order_id)
    WHERE order_date IS NOT NULL AND amount IS NOT NULL
)
SELECT * EXCLUDE (change_kind), {RETURNED} AS is_returned, change_kind FROM merged
"""

UPSERT_DIM_PRODUCTS = f"""
WITH saved AS ({LOAD_DIM_PRODUCTS}),
incoming AS ({ingestion_sql.cleaned(ingestion_sql.NAMED_FETCHED_PRODUCTS)})
SELECT product_id, i.product_name, i.category, i.category_mapped, i.price_usd,
       s.price_usd AS old_price_usd,
       CASE WHEN s.product_name IS NULL THEN 'inserted'
            WHEN i.product_name <> s.product_name OR i.category IS DISTINCT FROM s.category
                 OR i.price_usd IS DISTINCT FROM s.price_usd THEN 'updated'
            ELSE 'unchanged' END AS change_kind
FROM incoming i LEFT JOIN saved s USING (product_id)
UNION ALL
SELECT product_id, product_name, category, category_mapped, price_usd, price_usd, 'kept'
FROM saved ANTI JOIN incoming USING (product_id)
"""


def _sum_net_revenue(status_column: str) -> str:
    return f"sum(if({status_column} IN ('Returned', 'Cancelled'), 0, amount))::BIGINT"


RESTATE_MONTHLY_RETURNS = f"""
WITH statuses AS (
    SELECT h.order_date, amount, h.status AS booked, coalesce(m.status, h.status) AS latest
    FROM order_history h LEFT JOIN {LATEST_MESSAGES} m USING (order_id)
)
SELECT {MONTH} AS month, count(*) AS total_orders,
       count(*) FILTER (booked IS DISTINCT FROM latest) AS changed_orders,
       count(*) FILTER (booked = 'Returned') AS returns_before,
       count(*) FILTER (latest = 'Returned') AS returns_after,
       {_sum_net_revenue("booked")} AS net_revenue_before, {_sum_net_revenue("latest")} AS net_revenue_after
FROM statuses GROUP BY 1
"""


def _aggregate_orders_by(
    group_keys: str, source: str = "order_history", top: str = "ALL"
) -> str:
    return f"""(
        SELECT count(*) AS orders, {REVENUE} AS amount, min(order_date) AS first_date
        FROM {source} GROUP BY {group_keys} ORDER BY 2 DESC LIMIT {top}
    )"""


_FINANCIAL_YEAR_ORDERS = "(SELECT * FROM order_history WHERE order_date BETWEEN '2024-04-01' AND '2025-03-31')"
_CUSTOMER_AGGREGATES = _aggregate_orders_by("customer_id", CUSTOMER_ORDERS)
_DATASETS = [
    ("kpis", "count(*) * 0 + 1", REVENUE, _FINANCIAL_YEAR_ORDERS),
    ("recent", "count(*)", REVENUE, _FINANCIAL_YEAR_ORDERS),
    ("monthly", "count(*)", REVENUE, _aggregate_orders_by(MONTH)),
    ("categories", "count(*)", REVENUE, _aggregate_orders_by("category")),
    ("cities", "count(*)", REVENUE, _aggregate_orders_by("city", top="15")),
    ("payments", "count(*)", REVENUE, _aggregate_orders_by("payment_method")),
    (
        "top_prods",
        "count(*)",
        "sum(total_revenue)::BIGINT",
        f"({sales_sql.TOP_PRODUCTS})",
    ),
    ("ab_summary", "count(*)", REVENUE, _aggregate_orders_by("ab_group")),
    ("rfm_raw", "count(*)", REVENUE, _CUSTOMER_AGGREGATES),
    (
        "forecast",
        "if(count(*) > 0, count(*) + 3, 0)",
        REVENUE,
        _aggregate_orders_by(MONTH),
    ),
    ("ab_tests", "count(*)", "NULL", "range(4)"),
    (
        "cohort",
        "count(DISTINCT date_trunc('month', first_date))",
        "NULL",
        _CUSTOMER_AGGREGATES,
    ),
]

REFRESH_DASHBOARD = " UNION ALL ".join(
    f"SELECT '{name}' AS dataset, {count_expr} AS row_count, {revenue_expr} AS revenue FROM {source}"
    for name, count_expr, revenue_expr, source in _DATASETS
)

_BLANKS_AS_NULL = ", ".join(
    f"nullif({f.name}, '') AS {f.name}" for f in ORDER if f.dataType == STRING
)

EXPORT_ORDERS_CSV = f"""
SELECT * REPLACE ({_BLANKS_AS_NULL}) FROM order_history
WHERE order_date BETWEEN '2024-10-01' AND '2025-03-31'
"""

_VIEW_KEYS = {
    "vw_monthly_revenue": MONTH,
    "vw_category_summary": "category",
    "vw_customer_rfm": "customer_id",
    "vw_city_performance": "city",
    "vw_ab_test_results": "ab_group",
    "vw_payment_summary": "payment_method",
    "vw_weekly_trend": "year(order_date), week(order_date)",
}

SQL_OVER_VIEWS = " UNION ALL ".join(f"""
    SELECT '{view}' AS view_name, count(*) AS row_count,
           coalesce(sum(orders), 0)::BIGINT AS total_orders,
           coalesce({REVENUE}, 0) AS total_revenue, max(amount) AS top_revenue
    FROM {_aggregate_orders_by(group_keys)} WHERE orders >= 5
    """ for view, group_keys in _VIEW_KEYS.items())


def _normalize_spelling(column: str, canonical_values: str) -> str:
    def normalize(expr: str) -> str:
        return f"lower(nfc_normalize(trim({expr}, ' ')))"

    matches = f"list_filter({canonical_values}, lambda one: {normalize('one')} = {normalize(column)})"
    return f"""CASE WHEN list_contains({canonical_values}, {column}) THEN {column}
        WHEN trim({column}, ' ') <> '' THEN coalesce(list_min({matches}), {column}) END AS {column}"""


_STATUSES = "['Delivered', 'Shipped', 'Processing', 'Returned', 'Cancelled']"
_PAYMENT_METHODS = (
    "['UPI', 'Credit Card', 'Debit Card', 'Net Banking', 'COD', 'Wallet']"
)

CLEAN_ORDER_HISTORY = f"""
WITH respelled AS (
    SELECT order_id, customer_id, order_date, amount, state, zone, tier,
           {_normalize_spelling("city", "cities")}, {_normalize_spelling("status", _STATUSES)},
           {_normalize_spelling("payment_method", _PAYMENT_METHODS)},
           [o.city, state, zone, tier, o.status, o.payment_method] AS as_booked,
           min(order_id) OVER (PARTITION BY o.{", o.".join(ORDER.names[1:])}) AS first_id
    FROM order_history o, (SELECT list(city) AS cities FROM city_geography)
), placed AS (
    SELECT order_id, customer_id, order_date, amount, city, coalesce(o.state, g.state) AS state,
           coalesce(o.zone, g.zone) AS zone, coalesce(o.tier, g.tier) AS tier, status,
           payment_method, as_booked, first_id
    FROM respelled o LEFT JOIN city_geography g USING (city)
)
SELECT * EXCLUDE (as_booked, first_id),
       [city, state, zone, tier, status, payment_method] IS DISTINCT FROM as_booked AS repaired,
       if(customer_id IS NULL, NULL, nullif(first_id, order_id)) AS duplicate_of
FROM placed
"""

ORDER_STATUS_HISTORY = """
WITH states AS (
    SELECT * FROM order_feed WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, updated_at ORDER BY message_id DESC) = 1
), changes AS (
    SELECT * FROM states
    QUALIFY lag([status]) OVER (PARTITION BY order_id ORDER BY updated_at) IS DISTINCT FROM [status]
), spells AS (
    SELECT order_id, (row_number() OVER in_time)::INT AS spell_no, status,
           updated_at AS valid_from, lead(updated_at) OVER in_time AS valid_to
    FROM changes WINDOW in_time AS (PARTITION BY order_id ORDER BY updated_at)
)
SELECT *, (epoch_us(valid_to) - epoch_us(valid_from)) / 3.6e9 AS hours_in_status,
       valid_to IS NULL AS is_current
FROM spells
"""


def _top_n_by_revenue(report: str, column: str, limit: int) -> str:
    return f"""(
        SELECT '{report}', {column}, sum(amount) FROM order_history
        GROUP BY 2 ORDER BY 3 DESC, 2 NULLS LAST LIMIT {limit}
    )"""


WAREHOUSE_REPORTS = f"""
SELECT 'kpis' AS report, unnest(['total_orders', 'total_revenue', 'unique_customers']) AS item,
       unnest([count(*), {REVENUE}, {BUYER_COUNT}])::DOUBLE AS value
FROM order_history WHERE order_date BETWEEN '2023-10-15' AND '2024-02-10'
UNION ALL
SELECT 'growth', unnest(['revenue_growth', 'orders_growth']),
       unnest([revenue_growth, orders_growth])
FROM ({sales_sql.PERIOD_GROWTH})
UNION ALL {_top_n_by_revenue("top_products", "product_name", 25)}
UNION ALL {_top_n_by_revenue("top_cities", "city", 5)}
UNION ALL (
    SELECT 'recent_orders', order_id, amount FROM order_history
    ORDER BY order_date DESC, order_id LIMIT 100
)
UNION ALL
SELECT 'forecast', {month_label_sql("last_month + step")},
       {round_half_even("greatest(intercept + slope * (months + step), 0)")}
FROM (
    SELECT max(month_no) AS last_month, count(*) AS months, regr_slope(revenue, t) AS slope,
           regr_intercept(revenue, t) AS intercept, unnest(range(1, 7)) AS step
    FROM (
        SELECT {MONTH_NO} AS month_no, sum(amount) AS revenue, rank() OVER (ORDER BY month_no) AS t
        FROM order_history GROUP BY 1
    )
) WHERE months > 1
UNION ALL
SELECT 'ab_test', 't_statistic', t_statistic FROM ({experiments_sql.AB_TEST_ALL_METRICS})
WHERE metric = 'delivery_days'
"""

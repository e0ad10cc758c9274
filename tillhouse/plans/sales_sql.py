"""DuckDB SQL equivalents of the plans in `plans.sales`."""

from tillhouse.plans.common_sql import (
    BUYER_COUNT,
    MEAN_DELIVERY,
    MEAN_DISCOUNT,
    MONTH,
    MONTH_NO,
    RETURN_RATE,
    RETURN_COUNT,
    REVENUE,
    SALES_AGGREGATES,
    round_half_even,
    divide_half_up,
    json_number,
    month_label_sql,
    percent,
)

_TOTAL_ORDERS_SQL = "(SELECT count(*) FROM order_history)"
_TOTAL_REVENUE_SQL = "(SELECT sum(amount) FROM order_history)"


def _build_kpi_query(date_from: str, date_to: str) -> str:
    return f"""
    SELECT {SALES_AGGREGATES}, {BUYER_COUNT} AS unique_customers, {RETURN_RATE} AS return_rate,
           {MEAN_DELIVERY} AS avg_delivery_days, {MEAN_DISCOUNT} AS avg_discount
    FROM order_history WHERE order_date BETWEEN '{date_from}' AND '{date_to}'
    """


def _unpivot_kpis(kpi_query: str, name: str) -> str:
    return f"""(
        SELECT * FROM (SELECT COLUMNS(*)::DOUBLE FROM ({kpi_query}))
        UNPIVOT INCLUDE NULLS ({name} FOR kpi IN (COLUMNS(*)))
    )"""


KPI_SUMMARY = _build_kpi_query("2024-04-01", "2025-03-31")

KPI_YEAR_OVER_YEAR = f"""
SELECT *, current_value - earlier_value AS change,
       {percent("change", "earlier_value")} AS change_pct
FROM {_unpivot_kpis(KPI_SUMMARY, "current_value")}
JOIN {_unpivot_kpis(_build_kpi_query("2023-04-01", "2024-03-31"), "earlier_value")} USING (kpi)
"""


def _growth(metric: str) -> str:
    pct_change = f"(total_{metric} - prev_{metric}) / nullif(prev_{metric}, 0) * 100"
    return f"coalesce({round_half_even(pct_change, 1)}, 0) AS {metric}_growth"


PERIOD_GROWTH = f"""
WITH newest AS (SELECT order_date FROM order_history ORDER BY order_date DESC LIMIT 25000),
earlier AS (SELECT * FROM order_history WHERE order_date < (SELECT min(order_date) FROM newest)),
totals AS (
    SELECT (SELECT min(order_date) FROM newest) AS cutoff_date,
           {_TOTAL_ORDERS_SQL} AS total_orders,
           coalesce({_TOTAL_REVENUE_SQL}, 0)::BIGINT AS total_revenue,
           count(*) AS prev_orders, coalesce({REVENUE}, 0) AS prev_revenue
    FROM earlier
)
SELECT *, {_growth("revenue")}, {_growth("orders")} FROM totals
"""

MONTHLY_REVENUE = f"""
SELECT {MONTH} AS month, strftime(order_date, '%b %Y') AS month_name, {SALES_AGGREGATES},
       {RETURN_COUNT} AS total_returns, {RETURN_RATE} AS return_rate_pct, {BUYER_COUNT} AS unique_customers
FROM order_history GROUP BY 1, 2
"""

WEEKLY_TREND = f"""
SELECT year(order_date)::INT AS year, week(order_date)::INT AS week, {SALES_AGGREGATES}
FROM order_history GROUP BY 1, 2
"""

PAYMENT_SUMMARY = f"""
SELECT payment_method, {SALES_AGGREGATES}, {divide_half_up("100 * count(*)", _TOTAL_ORDERS_SQL)} AS pct_of_orders
FROM order_history GROUP BY 1
"""

STATUS_BREAKDOWN = f"""
SELECT status, count(*) AS order_count, {percent("count(*)", _TOTAL_ORDERS_SQL)} AS pct
FROM order_history GROUP BY 1
"""

CHANNEL_REVENUE_SHARE = f"""
SELECT traffic_source, {REVENUE} AS total_revenue, {percent(REVENUE, _TOTAL_REVENUE_SQL)} AS share_pct
FROM order_history GROUP BY 1
"""

RECENT_ORDERS = """
SELECT order_id, customer_id, product_name, category, city, amount, status, payment_method,
       order_date
FROM order_history ORDER BY order_date DESC, order_id LIMIT 20
"""

FILTER_ORDERS = """
SELECT * FROM order_history
WHERE order_date BETWEEN '2024-04-01' AND '2025-03-31'
  AND category IN ('Electronics', 'Apparel - Men', 'Apparel - Women')
  AND city IN ('Velmanthe', 'Quorovik', 'Tarvessa', 'D''Quarro')
  AND status = 'Delivered'
"""

EXPORT_PREVIEW = """
SELECT (row_number() OVER (ORDER BY order_date DESC, order_id))::INT AS row_no,
       count(*) OVER () AS match_count, *
FROM order_history WHERE order_date BETWEEN '2024-10-01' AND '2025-03-31'
QUALIFY row_no <= 50
"""

CATEGORY_SUMMARY = f"""
SELECT category, {SALES_AGGREGATES}, {MEAN_DISCOUNT} AS avg_discount_pct,
       {RETURN_RATE} AS return_rate_pct, {BUYER_COUNT} AS unique_customers,
       count(DISTINCT product_id) AS unique_products
FROM order_history GROUP BY 1
"""

CATEGORY_HIGHLIGHTS = f"""
SELECT first(category ORDER BY total_revenue DESC, category NULLS LAST) AS top_category,
       max(total_revenue) AS top_revenue,
       first(category ORDER BY return_rate_pct DESC, category NULLS LAST) AS most_returned_category,
       max(return_rate_pct) AS top_return_rate_pct,
       first(category ORDER BY avg_order_value DESC, category NULLS LAST) AS best_aov_category,
       max(avg_order_value) AS top_avg_order_value,
       sum(unique_products)::BIGINT AS unique_products
FROM ({CATEGORY_SUMMARY}) HAVING count(*) > 0
"""

CATEGORY_REVENUE_SHARE = f"""
SELECT category, {REVENUE} AS total_revenue, {percent(REVENUE, _TOTAL_REVENUE_SQL)} AS share_pct
FROM order_history GROUP BY 1
"""

CATEGORY_MONTHS = f"""(
    WITH sold AS (
        SELECT category, {MONTH_NO} AS m, {REVENUE} AS revenue FROM order_history GROUP BY 1, 2
    ),
    grid AS (
        SELECT category, unnest((SELECT range(min(m), max(m) + 1) FROM sold)) AS m
        FROM (SELECT DISTINCT category FROM sold)
    )
    SELECT grid.*, coalesce(revenue, 0) AS revenue
    FROM grid LEFT JOIN sold ON grid.category IS NOT DISTINCT FROM sold.category AND grid.m = sold.m
)"""

CATEGORY_MONTHLY_GROWTH = f"""
WITH compared AS (
    SELECT *, sum(revenue) OVER (PARTITION BY m) AS whole,
           lag(revenue) OVER series AS month_ago, lag(revenue, 12) OVER series AS year_ago
    FROM {CATEGORY_MONTHS} WINDOW series AS (PARTITION BY category ORDER BY m)
)
SELECT category, {month_label_sql("m")} AS month, revenue AS total_revenue,
       {percent("revenue", "whole")} AS share_pct,
       {percent("revenue - month_ago", "month_ago")} AS mom_growth_pct,
       {percent("revenue - year_ago", "year_ago")} AS yoy_growth_pct
FROM compared
"""


def format_compact_inr(amount: str) -> str:
    """Build an expression that formats a whole-rupee amount in its largest unit (Cr, L or K)."""
    return f"""'₹' || CASE
        WHEN {amount} >= 1e7 THEN printf('%.2f Cr', {amount} / 1e7)
        WHEN {amount} >= 1e5 THEN printf('%.1fL', {amount} / 1e5)
        WHEN {amount} >= 1e3 THEN printf('%.1fK', {amount} / 1e3)
        ELSE {amount}::BIGINT::VARCHAR END"""


FORMAT_REPORT = f"""
SELECT category, total_orders, unique_customers, {format_compact_inr("total_revenue")} AS revenue_label,
       format('₹{{:,}}', {round_half_even("avg_order_value")}::BIGINT) AS aov_label,
       printf('%.1f%%', return_rate_pct) AS return_label,
       printf('%.1f%%', avg_discount_pct) AS discount_label
FROM ({CATEGORY_SUMMARY})
"""


def _aggregate_with_mode(
    key: str, mode_columns: str, tiebreakers: str, aggregates: str
) -> str:
    """Build a query for each key's aggregates and most frequent combination of `mode_columns`."""
    return f"""
    WITH commonest AS (
        SELECT {key}, {mode_columns} FROM order_history GROUP BY {key}, {mode_columns}
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY count(*) DESC, {tiebreakers}) = 1
    ),
    figures AS (SELECT {key}, {aggregates} FROM order_history GROUP BY 1)
    SELECT commonest.*, figures.* EXCLUDE ({key})
    FROM commonest JOIN figures ON commonest.{key} IS NOT DISTINCT FROM figures.{key}
    """


_PRODUCT_METRICS = f"{SALES_AGGREGATES}, {RETURN_RATE} AS return_rate_pct"

TOP_PRODUCTS = f"""
SELECT * FROM ({_aggregate_with_mode("product_name", "category", "category", _PRODUCT_METRICS)})
ORDER BY total_revenue DESC, product_name NULLS LAST LIMIT 10
"""

PRODUCT_PERFORMANCE = f"""
WITH listed AS (SELECT id, title, try_cast(rating AS JSON) AS stated FROM product_snapshot),
sold AS (SELECT * FROM order_history WHERE product_id IS NOT NULL)
SELECT coalesce(id, product_id) AS product_id, id IS NOT NULL AS in_catalogue,
       title AS product_name,
       coalesce({json_number("stated", "$")}, {json_number("stated", "$.rate")}) AS rating,
       count(order_id) AS total_orders,
       sum(if(order_id IS NULL, 0, coalesce(quantity, 1)))::BIGINT AS units,
       coalesce({REVENUE}, 0) AS total_revenue, {BUYER_COUNT} AS unique_customers,
       {percent(RETURN_COUNT, "count(order_id)")} AS return_rate_pct,
       max(order_date) AS last_order_date
FROM listed FULL JOIN sold ON id = product_id GROUP BY 1, 2, 3, 4
"""

CITY_PERFORMANCE = _aggregate_with_mode(
    "city",
    "state, zone, tier",
    "state NULLS FIRST, zone NULLS FIRST, tier NULLS FIRST",
    f"""{SALES_AGGREGATES}, {MEAN_DELIVERY} AS avg_delivery_days, {RETURN_RATE} AS return_rate_pct,
        {BUYER_COUNT} AS unique_customers""",
)

TOP_CITIES = f"""
SELECT * FROM ({CITY_PERFORMANCE}) ORDER BY total_revenue DESC, city NULLS LAST LIMIT 15
"""

GEO_HIGHLIGHTS = f"""
SELECT first(city ORDER BY total_revenue DESC, city NULLS LAST) AS top_city,
       max(total_revenue) AS top_revenue, count(*) AS city_count,
       first(city ORDER BY c.avg_delivery_days, city NULLS LAST)
           FILTER (c.avg_delivery_days IS NOT NULL) AS fastest_city,
       min(c.avg_delivery_days) AS fastest_days, avg(c.avg_delivery_days) AS avg_delivery_days
FROM ({TOP_CITIES}) c HAVING count(*) > 0
"""

GEO_ROLLUP = f"""
SELECT CASE grouping(zone, state, city)
           WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'zone' ELSE 'total' END AS geo_level,
       zone, state, city, count(*) AS total_orders, {REVENUE} AS total_revenue,
       {RETURN_COUNT} AS total_returns, {BUYER_COUNT} AS unique_customers
FROM order_history GROUP BY ROLLUP (zone, state, city) HAVING count(*) > 0
"""

TOP_PRODUCTS_PER_CITY = f"""
WITH sold AS (
    SELECT city, {MONTH} AS month, product_id, count(*) AS total_orders, {REVENUE} AS total_revenue
    FROM order_history WHERE product_id IS NOT NULL GROUP BY 1, 2, 3
)
SELECT city, month,
       (row_number() OVER (market ORDER BY total_revenue DESC, product_id))::INT AS product_rank,
       product_id, total_orders, total_revenue,
       {percent("total_revenue", "sum(total_revenue) OVER market")} AS share_pct
FROM sold WINDOW market AS (PARTITION BY city, month) QUALIFY product_rank <= 10
"""

TIER_DELIVERY_PERFORMANCE = f"""
WITH tiers AS (
    SELECT tier, {MONTH} AS month, count(*) AS deliveries, avg(delivery_days) AS avg_days,
           list(delivery_days ORDER BY delivery_days) AS sorted_days,
           {percent(RETURN_COUNT, "count(*)")} AS return_rate_pct
    FROM order_history WHERE delivery_days IS NOT NULL GROUP BY 1, 2
)
SELECT tier, month, deliveries, avg_days,
       sorted_days[(50 * deliveries + 99) // 100] AS p50_days,
       sorted_days[(90 * deliveries + 99) // 100] AS p90_days,
       sorted_days[(99 * deliveries + 99) // 100] AS p99_days,
       return_rate_pct
FROM tiers
"""

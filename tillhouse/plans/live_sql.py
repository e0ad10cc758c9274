"""DuckDB SQL for the expected output of the `plans.live` streams after all input is processed."""

from tillhouse.plans.common_sql import (
    EXPERIMENT_ORDERS,
    LATEST_MESSAGES,
    RETURN_COUNT,
    REVENUE,
    IDENTIFIED_EVENTS,
)
from tillhouse.plans.ingestion_sql import ENRICH_ORDERS
from tillhouse.plans.sales_sql import MONTHLY_REVENUE
from tillhouse.plans.shoppers_sql import VISITOR_SESSIONS

STREAM_ORDER_UPSERTS = f"""
SELECT order_id, message_id, m.customer_id, m.product_id, m.order_date, m.city, m.status, tier,
       category, amount
FROM {LATEST_MESSAGES} m JOIN ({ENRICH_ORDERS}) USING (order_id)
"""

STREAM_CUSTOMER_TOTALS = f"""
SELECT customer_id, count(*) AS frequency, coalesce({REVENUE}, 0) AS monetary,
       {RETURN_COUNT} AS total_returns, max(order_date) AS last_order_date
FROM ({ENRICH_ORDERS}) WHERE customer_id IS NOT NULL GROUP BY 1
"""

STREAM_MONTHLY_REVENUE = f"SELECT * EXCLUDE (month_name) FROM ({MONTHLY_REVENUE})"

STREAM_AB_MONITOR = f"""
WITH arms AS (
    SELECT order_date, if(ab_group = 'A', amount, NULL) AS a, if(ab_group = 'B', amount, NULL) AS b
    FROM {EXPERIMENT_ORDERS}
),
running AS (
    SELECT order_date, count(a) OVER so_far AS n_a, count(b) OVER so_far AS n_b,
           avg(a) OVER so_far AS mean_a, avg(b) OVER so_far AS mean_b,
           var_samp(a) OVER so_far AS var_a, var_samp(b) OVER so_far AS var_b
    FROM arms WINDOW so_far AS (ORDER BY order_date)
    QUALIFY row_number() OVER (PARTITION BY order_date) = 1
)
SELECT * EXCLUDE (var_a, var_b),
       if(mean_a = 0, 0 * mean_b, 100 * (mean_b - mean_a) / mean_a) AS lift_pct,
       (mean_a - mean_b) / nullif(sqrt(var_a / n_a + var_b / n_b), 0) AS t_statistic
FROM running
"""

STREAM_HOURLY_STAGES = """
SELECT date_trunc('hour', event_time) AS hour_start, stage, count(*) AS event_count,
       count(DISTINCT visitor_id) AS visitors,
       count(*) FILTER (received_at > event_time + INTERVAL 1 HOUR) AS late_events
FROM (SELECT DISTINCT * FROM visit_events WHERE event_time IS NOT NULL) GROUP BY 1, 2
"""

STREAM_VISITOR_SESSIONS = VISITOR_SESSIONS

STREAM_CART_RECOVERY = f"""
WITH timed AS (SELECT *, event_time + INTERVAL 2 HOUR AS due_at FROM {IDENTIFIED_EVENTS})
SELECT event_id, visitor_id, customer_id, product_id, due_at
FROM timed added
WHERE stage = 'added_to_cart' AND due_at < (SELECT max(event_time) FROM timed) AND NOT EXISTS (
    SELECT 1 FROM timed later
    WHERE later.visitor_id = added.visitor_id AND later.stage IN ('added_to_cart', 'purchased')
      AND (later.event_time, later.event_id) > (added.event_time, added.event_id)
      AND later.event_time <= added.due_at
)
"""

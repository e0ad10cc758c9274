"""DuckDB reference queries for `plans.customers`."""

from tillhouse.plans.common_sql import (
    BUYER_COUNT,
    CUSTOMER_ORDERS,
    MEAN_AMOUNT,
    MONTH_NO,
    RETURN_COUNT,
    REVENUE,
    round_half_even,
    month_label_sql,
    percent,
)


def _customer_history_sql(orders: str) -> str:
    return f"""
    SELECT customer_id, count(*) AS frequency, {REVENUE} AS monetary,
           max(order_date) AS last_order_date, min(order_date) AS first_order_date,
           {MEAN_AMOUNT} AS avg_order_value, count(DISTINCT category) AS categories_bought,
           {RETURN_COUNT} AS total_returns
    FROM {orders} GROUP BY 1
    """


def _quintile_sql(column: str) -> str:
    """Return SQL for a quintile score: 1 plus the number of interpolated bin edges below a value.

    Edges are scaled by 5 so that they stay integers.
    """
    lower_index = "1 + k * (len(v) - 1) // 5"
    remainder = "(k * (len(v) - 1) % 5)"
    edge = f"v[{lower_index}] * (5 - {remainder}) + coalesce(v[1 + {lower_index}], 0) * {remainder}"
    edges = f"""(
        SELECT list_transform([1, 2, 3, 4], lambda k: {edge})
        FROM (SELECT list({column} ORDER BY {column}) AS v FROM measured)
    )"""
    return f"(1 + len(list_filter({edges}, lambda edge: edge < 5 * {column})))::INT"


def _rfm_scores_sql(orders: str) -> str:
    return f"""
    WITH measured AS (
        SELECT *, (max(last_order_date) OVER () - last_order_date + 1)::INT AS recency_days,
               row_number() OVER (ORDER BY frequency, customer_id) AS place
        FROM ({_customer_history_sql(orders)})
    ),
    scored AS (
        SELECT * EXCLUDE (place), 6 - {_quintile_sql("recency_days")} AS r_score,
               {_quintile_sql("place")} AS f_score, {_quintile_sql("monetary")} AS m_score
        FROM measured
    )
    SELECT *, r_score + f_score + m_score AS rfm_score FROM scored
    """


def _rfm_segments_sql(orders: str) -> str:
    return f"""
    SELECT customer_id, recency_days, frequency, monetary, r_score, f_score, m_score, rfm_score,
           CASE WHEN rfm_score >= 13 THEN 'Champions'
                WHEN rfm_score >= 11 THEN 'Loyal'
                WHEN r_score >= 4 AND rfm_score >= 9 THEN 'Potential Loyalist'
                WHEN r_score <= 2 AND rfm_score >= 9 THEN 'At Risk'
                WHEN rfm_score <= 6 THEN 'Lost'
                ELSE 'Need Attention' END AS segment
    FROM ({_rfm_scores_sql(orders)})
    """


CUSTOMER_RFM_BASE = _customer_history_sql("order_history")
RFM_SCORES = _rfm_scores_sql(CUSTOMER_ORDERS)
RFM_SEGMENTS = _rfm_segments_sql(CUSTOMER_ORDERS)

FREQUENCY_RANK = f"""
SELECT customer_id, frequency, row_number() OVER (ORDER BY frequency, customer_id) AS frequency_rank
FROM ({_customer_history_sql(CUSTOMER_ORDERS)})
"""

SPEND_QUINTILES = (
    f"SELECT customer_id, monetary, m_score AS spend_quintile FROM ({RFM_SCORES})"
)

RFM_SUMMARY = f"""
SELECT segment, count(*) AS customers,
       {round_half_even("sum(monetary) / count(*)", 1)} AS avg_monetary,
       {round_half_even("sum(frequency) / count(*)", 1)} AS avg_frequency,
       {round_half_even("sum(recency_days) / count(*)", 1)} AS avg_recency,
       sum(monetary)::BIGINT AS total_revenue
FROM ({RFM_SEGMENTS}) GROUP BY 1
"""

SEGMENT_DISTRIBUTION = f"""
WITH counts AS (
    SELECT segment, count(customer_id) AS customers
    FROM unnest(['Champions', 'Loyal', 'Potential Loyalist', 'At Risk', 'Need Attention', 'Lost'])
        AS known (segment)
    LEFT JOIN ({RFM_SEGMENTS}) USING (segment) GROUP BY 1
)
SELECT *,
       printf('%.1f', coalesce(customers / nullif(sum(customers) OVER (), 0) * 100, 0))::DOUBLE
           AS pct
FROM counts
"""

_FIRST_HALF_ORDERS = (
    f"(SELECT * FROM {CUSTOMER_ORDERS} WHERE order_date <= '2024-09-30')"
)

RFM_SEGMENT_MIGRATION = f"""
SELECT coalesce(earlier.segment, 'New') AS from_segment, present.segment AS to_segment,
       count(*) AS customers,
       sum(present.monetary - coalesce(earlier.monetary, 0))::BIGINT AS revenue_since
FROM ({RFM_SEGMENTS}) present LEFT JOIN ({_rfm_segments_sql(_FIRST_HALF_ORDERS)}) earlier USING (customer_id)
GROUP BY 1, 2
"""

SEGMENT_CATEGORY_MIX = f"""
SELECT segment, category, {BUYER_COUNT} AS customers, count(*) AS total_orders,
       {REVENUE} AS total_revenue, {RETURN_COUNT} AS total_returns,
       {percent(REVENUE, "sum(sum(amount)) OVER (PARTITION BY segment)")} AS share_pct
FROM order_history JOIN ({RFM_SEGMENTS}) USING (customer_id) GROUP BY 1, 2
"""

CUSTOMER_REVENUE_RANK = f"""
SELECT customer_id, monetary, row_number() OVER by_spend AS spend_rank,
       (sum(monetary) OVER by_spend)::BIGINT AS cumulative_revenue,
       {percent("sum(monetary) OVER by_spend", "sum(monetary) OVER ()")} AS cumulative_pct
FROM ({_customer_history_sql(CUSTOMER_ORDERS)}) WINDOW by_spend AS (ORDER BY monetary DESC, customer_id)
"""

ROLLING_ACTIVE_CUSTOMERS = f"""
WITH calendar AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE
        AS report_date
    FROM order_history
)
SELECT report_date, {BUYER_COUNT} FILTER (order_date = report_date) AS daily_customers,
       coalesce(sum(amount) FILTER (order_date = report_date), 0)::BIGINT AS daily_revenue,
       {BUYER_COUNT} AS customers_30d, coalesce({REVENUE}, 0) AS revenue_30d
FROM calendar LEFT JOIN order_history ON order_date BETWEEN report_date - 29 AND report_date
GROUP BY 1
"""

_COHORT_ORDERS = f"""(
    SELECT *, {month_label_sql("cohort_no")} AS cohort_month, (m - cohort_no)::INT AS period_number,
           max(m) OVER () - cohort_no AS last_period
    FROM (
        SELECT *, {MONTH_NO} AS m, min({MONTH_NO}) OVER (PARTITION BY customer_id) AS cohort_no
        FROM {CUSTOMER_ORDERS}
    )
)"""

ASSIGN_COHORTS = f"""
SELECT order_id, customer_id, order_date, cohort_month, period_number FROM {_COHORT_ORDERS}
"""

COHORT_COUNTS = f"""
SELECT cohort_month, period_number, {BUYER_COUNT} AS customers FROM {_COHORT_ORDERS} GROUP BY 1, 2
"""


def _retention_pct_sql(active_count: str, cohort_size: str) -> str:
    return round_half_even(f"{active_count} / {cohort_size} * 1000") + " / 10"


COHORT_RETENTION = f"""
WITH counts AS ({COHORT_COUNTS}),
grid AS (
    SELECT cohort_month, customers AS cohort_size,
           unnest((SELECT list(DISTINCT period_number) FROM counts)) AS period_number
    FROM counts WHERE counts.period_number = 0
)
SELECT cohort_month, period_number, coalesce(counts.customers, 0) AS customers, cohort_size,
       {_retention_pct_sql("coalesce(counts.customers, 0)", "cohort_size")} AS retention_pct
FROM grid LEFT JOIN counts USING (cohort_month, period_number)
"""

_HEATMAP_COLUMNS = ", ".join(
    _retention_pct_sql(f"{BUYER_COUNT} FILTER (period_number = {period})", BUYER_COUNT)
    + f" AS p{period}"
    for period in range(8)
)

COHORT_HEATMAP = f"""
SELECT cohort_month, {_HEATMAP_COLUMNS} FROM {_COHORT_ORDERS} GROUP BY 1 ORDER BY 1 LIMIT 8
"""

COHORT_REVENUE = f"""
WITH dated AS {_COHORT_ORDERS},
grid AS (
    SELECT cohort_month, unnest(range(max(last_period) + 1))::INT AS period_number,
           {BUYER_COUNT} AS cohort_size
    FROM dated GROUP BY 1
),
cells AS (
    SELECT grid.*, coalesce({REVENUE}, 0) AS revenue
    FROM grid LEFT JOIN dated USING (cohort_month, period_number) GROUP BY 1, 2, 3
)
SELECT *, (sum(revenue) OVER life)::BIGINT AS cumulative_revenue,
       sum(revenue) OVER life / cohort_size AS revenue_per_customer
FROM cells WINDOW life AS (PARTITION BY cohort_month ORDER BY period_number)
"""

COHORT_RETENTION_BY_SOURCE = f"""
WITH dated AS {_COHORT_ORDERS},
eligible AS (
    SELECT customer_id, first(traffic_source ORDER BY order_date, order_id) AS traffic_source,
           unnest(range(max(last_period) + 1))::INT AS period_number
    FROM dated GROUP BY 1
),
active AS (SELECT DISTINCT customer_id, period_number, 1 AS bought FROM dated)
SELECT traffic_source, period_number, count(*) AS eligible_customers,
       count(bought) AS active_customers, {percent("count(bought)", "count(*)")} AS retention_pct
FROM eligible LEFT JOIN active USING (customer_id, period_number) GROUP BY 1, 2
"""

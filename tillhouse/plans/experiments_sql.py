"""DuckDB reference queries for `plans.experiments`.

The bootstrap is omitted because it has no single exact result.
"""

from tillhouse.plans.common_sql import (
    EXPERIMENT_ORDERS,
    BUYER_COUNT,
    MEAN_DELIVERY,
    MEAN_DISCOUNT,
    MONTH,
    RETURN_RATE,
    RETURNED,
    SALES_AGGREGATES,
    IDENTIFIED_EVENTS,
    round_half_even,
    normal_p_value,
    percent,
    student_t_p_value,
)

_METRIC_NAMES = "['amount', 'delivery_days', 'discount_pct', 'is_returned']"

# Unpivot to one row per order and non-null metric. A metric with no values gets one row of nulls.
_METRIC_VALUES = f"""(
    SELECT * FROM unnest({_METRIC_NAMES}) AS known (metric)
    LEFT JOIN (
        SELECT * FROM (
            SELECT order_id, customer_id, ab_group, unnest({_METRIC_NAMES}) AS metric,
                   unnest([amount::DOUBLE, delivery_days, discount_pct, {RETURNED}]) AS x
            FROM {EXPERIMENT_ORDERS}
        ) WHERE x IS NOT NULL
    ) USING (metric)
)"""

_ARM_AGGREGATES = ", ".join(
    f"{agg_func}(x) FILTER (ab_group = '{arm.upper()}') AS {name}_{arm}"
    for name, agg_func in [
        ("n", "count"),
        ("mean", "avg"),
        ("std", "stddev_pop"),
        ("median", "median"),
        ("sample_var", "var_samp"),
    ]
    for arm in "ab"
)


def _welch_test_sql(source: str, group_keys: str) -> str:
    return f"""(
        SELECT *, {student_t_p_value("t_statistic", "df")} AS p_value_ttest
        FROM (
            SELECT *, sample_var_a / n_a AS va, sample_var_b / n_b AS vb,
                   (mean_a - mean_b) / nullif(sqrt(va + vb), 0) AS t_statistic,
                   pow(va + vb, 2) / (va * va / (n_a - 1) + vb * vb / (n_b - 1)) AS df
            FROM (SELECT {group_keys}, {_ARM_AGGREGATES} FROM {source} GROUP BY {group_keys})
        )
    )"""


# Derive U from arm A's rank sum (average ranks for ties) rather than by counting pairs.
_RANK_TEST = f"""(
    WITH ranked AS (
        SELECT *, count(x) OVER (PARTITION BY metric, x) AS ties,
               rank() OVER (PARTITION BY metric ORDER BY x) AS lowest_rank
        FROM {_METRIC_VALUES}
    ),
    sums AS (
        SELECT metric, count(x) FILTER (ab_group = 'A') AS a, count(x) FILTER (ab_group = 'B') AS b,
               coalesce(sum(lowest_rank + (ties - 1) / 2) FILTER (ab_group = 'A'), 0) AS rank_sum,
               sum(ties * ties - 1) AS tie_term
        FROM ranked GROUP BY 1
    ),
    scores AS (
        SELECT metric, rank_sum - a * (a + 1) / 2 AS u_statistic,
               if(a * b > 0, a * b / 12 * (a + b + 1 - tie_term / ((a + b) * (a + b - 1))), 0) AS v,
               greatest(0, abs(u_statistic - a * b / 2) - 0.5) / nullif(sqrt(v), 0) AS z_score
        FROM sums
    )
    SELECT metric, u_statistic, z_score, {normal_p_value("z_score")} AS p_value_mwu FROM scores
)"""

_TEST_RESULTS = f"""(
    SELECT *, mean_b - mean_a AS gain, sqrt((std_a * std_a + std_b * std_b) / 2) AS spread,
           if(spread = 0, 0 * gain, -gain / spread) AS cohens_d,
           if(mean_a = 0, 0 * gain, 100 * gain / mean_a) AS lift_pct,
           coalesce(p_value_ttest < 0.05, false) AS significant,
           printf('%.1f%%', 100 * (1 - p_value_ttest)) AS confidence,
           if(significant, if(gain > 0, 'B', 'A'), 'No winner (inconclusive)') AS winner,
           CASE WHEN abs(cohens_d) > 0.8 THEN 'Large' WHEN abs(cohens_d) > 0.5 THEN 'Medium'
                WHEN abs(cohens_d) > 0.2 THEN 'Small' ELSE 'Negligible' END AS effect_size_label,
           printf('B is %.1f%% %s A', abs(lift_pct), if(gain < 0, 'below', 'above')) AS comparison,
           printf('On mean %s, %s; the difference is %s at the 0.05 level.', metric,
                  coalesce(comparison, 'the lift is undefined'),
                  if(significant, 'significant', 'not significant')) AS interpretation
    FROM {_welch_test_sql(_METRIC_VALUES, "metric")} JOIN {_RANK_TEST} USING (metric)
)"""


def _round_columns(places: int, *columns: str) -> str:
    return ", ".join(
        f"{round_half_even(column, places)} AS {column}" for column in columns
    )


_DESCRIPTIVE_COLUMNS = "n_a, n_b, " + _round_columns(
    2, "mean_a", "mean_b", "std_a", "std_b", "median_a", "median_b"
)
_EFFECT_SIZE_COLUMNS = (
    f"{_round_columns(4, 'cohens_d')}, {_round_columns(2, 'lift_pct')}"
)
_TEST_RESULT_COLUMNS = f"{_round_columns(4, 't_statistic', 'p_value_ttest', 'p_value_mwu')}, {_EFFECT_SIZE_COLUMNS}"

AB_GROUP_SUMMARY = f"""
SELECT ab_group, {SALES_AGGREGATES}, {RETURN_RATE} AS return_rate_pct, {BUYER_COUNT} AS unique_customers,
       {MEAN_DISCOUNT} AS avg_discount_pct, {MEAN_DELIVERY} AS avg_delivery_days
FROM order_history GROUP BY 1
"""

AB_DESCRIPTIVES = f"SELECT metric, {_DESCRIPTIVE_COLUMNS} FROM {_TEST_RESULTS}"

WELCH_T_TEST = f"""
SELECT metric, n_a, n_b, {_round_columns(4, "t_statistic", "p_value_ttest")} FROM {_TEST_RESULTS}
"""

MANN_WHITNEY_U = f"""
SELECT metric, n_a, n_b, u_statistic, z_score, {round_half_even("p_value_mwu", 4)} AS p_value
FROM {_TEST_RESULTS}
"""

AB_EFFECT_SIZE = (
    f"SELECT metric, {_EFFECT_SIZE_COLUMNS}, effect_size_label FROM {_TEST_RESULTS}"
)

AB_TEST = f"""
SELECT metric, {_DESCRIPTIVE_COLUMNS}, {_TEST_RESULT_COLUMNS}, significant, confidence, winner, effect_size_label,
       interpretation
FROM {_TEST_RESULTS} WHERE metric = 'amount'
"""

AB_TEST_ALL_METRICS = f"""
SELECT metric, n_a, n_b, {_round_columns(2, "mean_a", "mean_b")}, {_TEST_RESULT_COLUMNS}, significant, winner,
       effect_size_label
FROM {_TEST_RESULTS}
"""

_SEGMENT_VALUES = f"""(
    SELECT ab_group, amount AS x,
           unnest(['category', 'city', 'age_group', 'traffic_source', 'payment_method'])
               AS dimension,
           unnest([category, city, age_group, traffic_source, payment_method]) AS segment
    FROM {EXPERIMENT_ORDERS}
)"""

AB_TEST_BY_SEGMENT = f"""
WITH tests AS (
    SELECT *, p_value_ttest * count(*) OVER () / row_number() OVER (ORDER BY p_value_ttest) AS bound
    FROM {_welch_test_sql(_SEGMENT_VALUES, "dimension, segment")}
    WHERE segment IS NOT NULL AND t_statistic IS NOT NULL
),
adjusted AS (SELECT *, min(bound) OVER (ORDER BY p_value_ttest DESC) AS q FROM tests)
SELECT dimension, segment, n_a, n_b, mean_a, mean_b, t_statistic,
       {round_half_even("p_value_ttest", 4)} AS p_value, {round_half_even("q", 4)} AS p_adjusted,
       q < 0.05 AS significant
FROM adjusted
"""

AB_TEST_BY_CUSTOMER = f"""
WITH centred AS (
    SELECT *, if(ab_group = 'B', 1, -1) * (x - avg(x) OVER arm) / count(x) OVER arm AS pull
    FROM {_METRIC_VALUES} WINDOW arm AS (PARTITION BY metric, ab_group)
),
spreads AS (
    SELECT metric, count(d) AS clusters, sum(d * d) AS squares
    FROM (
        SELECT metric, sum(pull) AS d FROM centred
        GROUP BY metric, coalesce('customer ' || customer_id, 'order ' || order_id)
    )
    GROUP BY 1
),
compared AS (
    SELECT metric, clusters, gain AS mean_diff,
           if(gain IS NULL, NULL, sqrt(clusters / nullif(clusters - 1, 0) * squares)) AS std_err
    FROM spreads JOIN {_TEST_RESULTS} USING (metric)
),
tested AS (SELECT *, {normal_p_value("(mean_diff / nullif(std_err, 0))")} AS p FROM compared)
SELECT * EXCLUDE (p), {round_half_even("p", 4)} AS p_value, coalesce(p < 0.05, false) AS significant
FROM tested
"""

AB_BALANCE_CHECK = f"""
WITH counted AS (
    SELECT {MONTH} AS month, count(*) FILTER (ab_group = 'A') AS n_a,
           count(*) FILTER (ab_group = 'B') AS n_b, count(*) - n_a - n_b AS n_other,
           pow(n_a - n_b, 2) / nullif(n_a + n_b, 0) AS chi_square,
           {BUYER_COUNT} FILTER (ab_group = 'A') + {BUYER_COUNT} FILTER (ab_group = 'B')
               - {BUYER_COUNT} FILTER (ab_group IN ('A', 'B')) AS customers_in_both
    FROM order_history GROUP BY 1
),
tested AS (SELECT *, {normal_p_value("sqrt(chi_square)")} AS p FROM counted)
SELECT month, n_a, n_b, n_other, chi_square, {round_half_even("p", 4)} AS p_value,
       coalesce(p < 0.001, false) AS imbalanced, customers_in_both
FROM tested
"""

AB_CONVERSION_TEST = f"""
WITH timed AS {IDENTIFIED_EVENTS},
visitors AS (
    SELECT visitor_id, min(ab_group) FILTER (ab_group IN ('A', 'B')) AS arm,
           min(event_time) FILTER (stage = 'checkout') AS checked_out
    FROM timed GROUP BY 1
    HAVING count(DISTINCT ab_group) FILTER (ab_group IN ('A', 'B')) = 1 AND checked_out IS NOT NULL
),
outcomes AS (
    SELECT arm, EXISTS (
        SELECT 1 FROM timed e
        WHERE e.visitor_id = v.visitor_id AND stage = 'purchased' AND event_time > checked_out
    ) AS bought
    FROM visitors v
),
rates AS (
    SELECT count(*) FILTER (arm = 'A') AS n_a, count(*) FILTER (arm = 'B') AS n_b,
           count(*) FILTER (arm = 'A' AND bought) AS buyers_a,
           count(*) FILTER (arm = 'B' AND bought) AS buyers_b,
           buyers_a / nullif(n_a, 0) AS rate_a, buyers_b / nullif(n_b, 0) AS rate_b,
           avg(bought::INT) AS pooled,
           (rate_b - rate_a) / nullif(sqrt(pooled * (1 - pooled) * (1 / n_a + 1 / n_b)), 0) AS z
    FROM outcomes
),
tested AS (SELECT *, {normal_p_value("z")} AS p FROM rates)
SELECT n_a, n_b, buyers_a, buyers_b, {percent("rate_b - rate_a", "rate_a")} AS lift_pct,
       z AS z_score, {round_half_even("p", 4)} AS p_value, coalesce(p < 0.05, false) AS significant
FROM tested
"""

"""DuckDB reference queries for `plans.forecasts`."""

from tillhouse.plans.common_sql import (
    MONTH_NO,
    REVENUE,
    round_half_even,
    month_label_sql,
    student_t_p_value,
)
from tillhouse.plans.sales_sql import CATEGORY_MONTHS, format_compact_inr

_SHOP_SERIES = f"""(
    SELECT 0 AS series, {MONTH_NO} AS m, {REVENUE} AS revenue,
           (row_number() OVER (ORDER BY m) - 1)::INT AS t
    FROM order_history GROUP BY m
)"""

_PRODUCT_SERIES = f"""(
    WITH sold AS (
        SELECT product_id AS series, {MONTH_NO} AS m, {REVENUE} AS revenue
        FROM order_history GROUP BY 1, 2
    ),
    grid AS (
        SELECT series, min(m) AS first_m, unnest(range(min(m), (SELECT max(m) + 1 FROM sold))) AS m
        FROM sold WHERE series IS NOT NULL GROUP BY 1
    )
    SELECT series, m, coalesce(revenue, 0) AS revenue, m - first_m AS t
    FROM grid LEFT JOIN sold USING (series, m)
)"""


def _trend_fit_sql(series: str) -> str:
    return f"""(
        WITH points AS {series},
        lines AS (
            SELECT series, count(*)::INT AS n, max(m) AS last_m, avg(t) AS mean_t,
                   nullif(regr_sxx(revenue, t), 0) AS sxx,
                   if(n > 1, regr_slope(revenue, t), NULL) AS slope,
                   if(n > 1, regr_intercept(revenue, t), NULL) AS intercept,
                   if(min(revenue) < max(revenue), corr(revenue, t), NULL) AS r
            FROM points GROUP BY 1
        )
        SELECT lines.*,
               if(n > 2, sqrt(sum(pow(revenue - intercept - slope * t, 2)) / (n - 2)), NULL) AS s
        FROM points JOIN lines USING (series)
        GROUP BY lines.series, n, last_m, mean_t, sxx, slope, intercept, r
    )"""


def _forecast_sql(series: str, std_err: str) -> str:
    return f"""(
        SELECT *, {month_label_sql("last_m + step")} AS month, (n + step - 1)::INT AS t,
               intercept + slope * t AS line,
               1.96 * {std_err} * sqrt(1 + 1 / n + pow(t - mean_t, 2) / sxx) AS half,
               if(line < 0, 0, line) AS forecast, if(line < half, 0, line - half) AS ci_lower,
               line + half AS ci_upper
        FROM (SELECT *, unnest([1, 2, 3]) AS step FROM {_trend_fit_sql(series)})
    )"""


_SHOP_FORECAST = _forecast_sql(_SHOP_SERIES, "s / sqrt(sxx)")

TIME_INDEX = f"SELECT {month_label_sql('m')} AS month, t, revenue AS total_revenue FROM {_SHOP_SERIES}"

REVENUE_TREND_FIT = f"""
WITH fit AS (
    SELECT coalesce(max(n), 0) AS n_months, max(slope) AS slope, max(intercept) AS intercept,
           max(r) AS r_value, max(s / sqrt(sxx)) AS slope_std_err
    FROM {_trend_fit_sql(_SHOP_SERIES)}
),
tested AS (
    SELECT *, {student_t_p_value("(slope / nullif(slope_std_err, 0))", "(n_months - 2)")} AS p FROM fit
)
SELECT * EXCLUDE (p), {round_half_even("p", 4)} AS p_value FROM tested
"""

REVENUE_FORECAST = f"""
SELECT month, n AS n_months, slope, forecast, ci_lower, ci_upper FROM {_SHOP_FORECAST}
"""

_FIT_COLUMNS = f"{round_half_even('r * r', 3)} AS r_squared, {round_half_even('slope', 2)} AS slope"

ACTUALS_WITH_FORECAST = f"""
SELECT {month_label_sql("m")} AS month, t, 'actual' AS row_type, revenue AS total_revenue,
       revenue::DOUBLE AS forecast, NULL::DOUBLE AS ci_lower, NULL::DOUBLE AS ci_upper,
       {_FIT_COLUMNS}
FROM {_SHOP_SERIES} JOIN {_trend_fit_sql(_SHOP_SERIES)} USING (series)
UNION ALL
SELECT month, t, 'forecast', NULL, {round_half_even("forecast")}, {round_half_even("ci_lower")},
       {round_half_even("ci_upper")}, {_FIT_COLUMNS}
FROM {_SHOP_FORECAST}
"""

FORECAST_HIGHLIGHTS = f"""
WITH projected AS (SELECT * FROM ({ACTUALS_WITH_FORECAST}) WHERE row_type = 'forecast')
SELECT near.r_squared, near.slope, near.month AS next_month, near.forecast AS next_forecast,
       far.month AS outlook_month, far.forecast AS outlook_forecast
FROM projected near JOIN projected far ON far.t = near.t + 2
"""

_FORECAST_LABELS = ", ".join(
    f"if({column} <> 0, {format_compact_inr(column)}, '—') AS {column}_label"
    for column in ("forecast", "ci_lower", "ci_upper")
)

FORMAT_FORECAST = f"""
SELECT month, {_FORECAST_LABELS} FROM ({ACTUALS_WITH_FORECAST}) WHERE row_type = 'forecast'
"""

FORECAST_BY_PRODUCT = f"""
SELECT series AS product_id, month, n AS n_months, slope, forecast, ci_lower, ci_upper
FROM {_forecast_sql(_PRODUCT_SERIES, "s")} WHERE n >= 3
"""

FORECAST_BACKTEST = f"""
WITH points AS {CATEGORY_MONTHS},
origins AS (
    SELECT *, regr_slope(revenue, m) OVER past AS slope, avg(m) OVER past AS mean_m,
           avg(revenue) OVER past AS mean_revenue
    FROM points WINDOW past AS (PARTITION BY category ORDER BY m) QUALIFY count(*) OVER past >= 6
),
trials AS (
    SELECT o.category, (p.m - o.m)::INT AS horizon, o.revenue - p.revenue AS naive_miss,
           greatest(0, mean_revenue + slope * (p.m - mean_m)) - p.revenue AS miss
    FROM origins o
    JOIN points p ON o.category IS NOT DISTINCT FROM p.category AND p.m - o.m BETWEEN 1 AND 3
)
SELECT category, horizon, count(*) AS forecasts, avg(abs(miss)) AS mae,
       avg(abs(naive_miss)) AS naive_mae, avg(miss) AS bias
FROM trials GROUP BY 1, 2
"""

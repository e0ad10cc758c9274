"""Shared SQL fragments for the DuckDB reference queries.

The queries are deliberately naive, using global sorts and pairwise joins, so that they share as
little logic as possible with the Spark plans they are compared against.
"""

MONTH = "strftime(order_date, '%Y-%m')"
MONTH_NO = "(year(order_date) * 12 + month(order_date) - 1)"
RETURNED = "(status IS NOT DISTINCT FROM 'Returned')::INT"
RETURN_COUNT = f"sum({RETURNED})::BIGINT"
REVENUE = "sum(amount)::BIGINT"
BUYER_COUNT = "count(DISTINCT customer_id)"


def month_label_sql(month_no: str) -> str:
    """Return SQL that formats a `MONTH_NO`-style month number as YYYY-MM."""
    return f"printf('%04d-%02d', ({month_no}) // 12, ({month_no}) % 12 + 1)"


def round_half_even(value: str, places: int = 0) -> str:
    """Return SQL that scales a double, rounds it half to even and scales it back."""
    scaled = f"(({value})::DOUBLE * {10**places})"
    return f"(if({scaled} - floor({scaled}) = 0.5, 2 * round({scaled} / 2), round({scaled})) / {10**places} + 0)"


def divide_half_up(numerator: str, divisor: str) -> str:
    """Return SQL for exact division of integers, rounded half away from zero to two decimals."""
    hundredths = (
        f"(200 * abs({numerator})::HUGEINT + {divisor}) // (2 * nullif({divisor}, 0))"
    )
    return f"(sign({numerator}) * ({hundredths}) / 100)"


def percent(part: str, total: str) -> str:
    """Return SQL for an unrounded percentage, which is null if `total` is 0."""
    return f"(({part})::DOUBLE * 100 / nullif({total}, 0))"


def _simpson_integral(integrand: str, upper: str, steps: int = 2000) -> str:
    """Return SQL that integrates an expression in `{x}` from 0 to `upper` by Simpson's rule."""
    weight = f"CASE WHEN i IN (0, {steps}) THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END"
    value = integrand.replace("{x}", f"(i * {upper} / {steps})")
    terms = f"list_transform(range({steps + 1}), lambda i: {weight} * {value})"
    return f"(list_sum({terms}) * {upper} / {3 * steps})"


def normal_p_value(z: str) -> str:
    """Return SQL for the two-sided p-value of a z-score, by integrating the normal density."""
    area = _simpson_integral("exp(-pow({x}, 2) / 2)", f"least(abs({z}), 10)")
    return f"if({z} IS NULL, NULL, greatest(0, 1 - {area} * sqrt(2 / pi())))"


def student_t_p_value(t: str, dof: str) -> str:
    """Return SQL for the two-sided p-value of a t-statistic with `dof` degrees of freedom.

    The density is integrated over the angle atan(t / sqrt(dof)).
    """
    angle = f"least(atan(abs({t}) / sqrt({dof})), 12 / sqrt({dof}))"
    area = _simpson_integral(f"pow(cos({{x}}), {dof} - 1)", angle)
    scale = f"exp(lgamma(({dof} + 1) / 2) - lgamma({dof} / 2)) / sqrt(pi())"
    return f"if({t} IS NULL, NULL, greatest(0, 1 - 2 * {scale} * {area}))"


MEAN_AMOUNT = divide_half_up("sum(amount)", "count(*)")
MEAN_DELIVERY = divide_half_up("sum(delivery_days)", "count(delivery_days)")
MEAN_DISCOUNT = "round(avg(discount_pct), 2)"
RETURN_RATE = divide_half_up(f"100 * {RETURN_COUNT}", "count(*)")
SALES_AGGREGATES = f"count(*) AS total_orders, {REVENUE} AS total_revenue, {MEAN_AMOUNT} AS avg_order_value"

CUSTOMER_ORDERS = "(SELECT * FROM order_history WHERE customer_id IS NOT NULL)"
EXPERIMENT_ORDERS = "(SELECT * FROM order_history WHERE ab_group IN ('A', 'B'))"
IDENTIFIED_EVENTS = """(
    SELECT DISTINCT * FROM visit_events WHERE visitor_id IS NOT NULL AND event_time IS NOT NULL
)"""
LATEST_MESSAGES = """(
    SELECT * FROM order_feed WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, message_id DESC) = 1
)"""
CART_SNAPSHOTS = """(
    SELECT fetched_at, page_id, unnest(carts) AS cart, generate_subscripts(carts, 1) AS place
    FROM cart_pages
)"""


def json_number(document: str, path: str) -> str:
    """Return SQL that extracts the value at a JSON path as a double, or null if not numeric."""
    is_number = f"json_type({document}, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"if({is_number}, json_extract_string({document}, '{path}')::DOUBLE, NULL)"

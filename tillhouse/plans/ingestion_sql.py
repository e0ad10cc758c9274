"""DuckDB SQL equivalents of the plans in `plans.ingestion`."""

from tillhouse.plans.common_sql import (
    CART_SNAPSHOTS,
    LATEST_MESSAGES,
    MONTH,
    RETURNED,
    REVENUE,
    round_half_even,
    json_number,
)

PRODUCT_LISTS = """(
    SELECT * FROM (SELECT fetched_at, page_id, try_cast(body AS JSON) AS page FROM product_pages)
    WHERE json_type(page, '$.products') = 'ARRAY'
)"""

_TEXT_FIELDS = ", ".join(
    f"if(json_type(item, '$.{name}') = 'VARCHAR', item ->> '{name}', NULL) AS {name}"
    for name in ("title", "description", "category")
)

_CALENDAR_COLUMNS = f"""
    {MONTH} AS month, strftime(order_date, '%b %Y') AS month_name, dayname(order_date) AS dow,
    week(order_date)::INT AS week, year(order_date)::INT AS year
"""


def _fetched_products_sql(condition: str) -> str:
    return f"""
    WITH items AS (
        SELECT fetched_at, page_id, unnest(listed) AS item, generate_subscripts(listed, 1) AS place
        FROM (SELECT *, json_extract(page, '$.products[*]') AS listed FROM {PRODUCT_LISTS})
    )
    SELECT try_cast(item ->> 'id' AS BIGINT) AS id, {_TEXT_FIELDS},
           {json_number("item", "$.price")} AS price,
           nullif((item -> 'rating')::VARCHAR, 'null') AS rating
    FROM items
    WHERE json_type(item, '$.id') IN ('BIGINT', 'UBIGINT') AND id IS NOT NULL AND {condition}
    QUALIFY row_number()
        OVER (PARTITION BY id ORDER BY fetched_at DESC, page_id DESC, place DESC) = 1
    """


def cleaned(raw_products: str) -> str:
    """Build a query that maps raw products to the product dimension schema."""
    return f"""
    SELECT id AS product_id, title AS product_name, category,
           coalesce(category_label, 'Other') AS category_mapped, price AS price_usd,
           {round_half_even("price * 83.5", 2)} AS price_inr,
           coalesce({json_number("try_cast(rating AS JSON)", "$.rate")}, 4) AS rating_score,
           100 AS rating_count, description
    FROM {raw_products} LEFT JOIN category_map USING (category)
    """


def fact_layout_sql(orders: str) -> str:
    """Build a query that adds fact table defaults, calendar columns and a return flag to orders."""
    return f"""
    SELECT * REPLACE (coalesce(quantity, 1) AS quantity, coalesce(discount_pct, 0) AS discount_pct),
           {_CALENDAR_COLUMNS}, {RETURNED} AS is_returned
    FROM {orders}
    """


def _enriched_orders_sql(products_query: str) -> str:
    net_amount = round_half_even(
        "price_inr * coalesce(quantity, 1) * (1 - coalesce(discount, 0))"
    )
    priced_orders = f"""(
        SELECT order_id, customer_id, product_id, product_name, category_mapped AS category,
               order_date, city, state, zone, tier, quantity, price_inr AS unit_price,
               {round_half_even("discount * 100", 1)} AS discount_pct,
               if(price_inr IS NULL, NULL, least(greatest({net_amount}, 99), 49999))::BIGINT AS amount,
               payment_method, status, age_group, traffic_source, delivery_days, ab_group
        FROM {LATEST_MESSAGES}
        LEFT JOIN ({products_query}) USING (product_id) LEFT JOIN city_geography USING (city)
    )"""
    return fact_layout_sql(priced_orders)


NAMED_FETCHED_PRODUCTS = f"({_fetched_products_sql('title IS NOT NULL')})"

READ_PRODUCTS_JSON = f"SELECT * EXCLUDE (rating) FROM ({_fetched_products_sql('true')})"

NORMALIZE_PRODUCTS = """
SELECT id AS product_id, title AS product_name, description, category, price AS price_usd, rating
FROM product_snapshot
"""

SAVED_PRODUCTS = cleaned("product_snapshot")
CONVERT_CURRENCY = f"SELECT product_id, price_usd, price_inr FROM ({SAVED_PRODUCTS})"
EXTRACT_RATING = (
    f"SELECT product_id, rating_score, rating_count FROM ({SAVED_PRODUCTS})"
)
MAP_CATEGORIES = f"SELECT product_id, category, category_mapped FROM ({SAVED_PRODUCTS})"

INGEST_PRODUCTS = f"""
{cleaned(NAMED_FETCHED_PRODUCTS)}
UNION ALL
SELECT * FROM ({SAVED_PRODUCTS}) WHERE product_name IS NOT NULL AND NOT EXISTS {PRODUCT_LISTS}
"""

FLATTEN_CARTS = f"""
SELECT cart.id AS cart_id, coalesce(cart.user_id, 0) AS user_id, fetched_at::DATE AS cart_date,
       coalesce(item.id, item.product_id) AS product_id, coalesce(item.quantity, 1) AS quantity
FROM (SELECT *, unnest(cart.products) AS item FROM {CART_SNAPSHOTS}) WHERE item IS NOT NULL
"""

ENRICH_ORDERS = _enriched_orders_sql(SAVED_PRODUCTS)
EXTRACTED_ORDERS = _enriched_orders_sql(INGEST_PRODUCTS)

ENRICH_WITH_PRODUCTS = f"""
SELECT order_id, product_id, product_name, category_mapped AS category, price_inr AS unit_price,
       quantity, discount
FROM {LATEST_MESSAGES} LEFT JOIN ({SAVED_PRODUCTS}) USING (product_id)
"""

ENRICH_WITH_GEOGRAPHY = (
    f"SELECT order_id, city, state, zone, tier FROM ({ENRICH_ORDERS})"
)
PRICE_ORDERS = f"SELECT order_id, quantity, unit_price, discount_pct, amount FROM ({ENRICH_ORDERS})"
FLAG_RETURNS = f"SELECT order_id, status, {RETURNED} AS is_returned FROM order_history"
CALENDAR_COLUMNS = (
    f"SELECT order_id, order_date, {_CALENDAR_COLUMNS} FROM order_history"
)
STAGE_ORDER_HISTORY = (
    f"SELECT *, {_CALENDAR_COLUMNS}, {RETURNED} AS is_returned FROM order_history"
)

EXTRACT_TO_STAGING = f"""
SELECT (SELECT count(*) FROM ({INGEST_PRODUCTS})) AS product_count,
       (SELECT count(*) FROM ({FLATTEN_CARTS})) AS cart_line_count,
       count(*) AS order_count, coalesce({REVENUE}, 0) AS total_revenue
FROM ({EXTRACTED_ORDERS})
"""

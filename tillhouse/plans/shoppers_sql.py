"""DuckDB SQL equivalents of the plans in `plans.shoppers`."""

from tillhouse.plans.common_sql import CART_SNAPSHOTS, IDENTIFIED_EVENTS, percent

_FUNNEL_STAGES = "['visited', 'viewed', 'added_to_cart', 'checkout', 'purchased']"

# Events in `walks` reached by following the funnel stages in order, at strictly increasing times.
_FUNNEL_PATHS_CTE = f"""
chains (walk, stage_no, event_time) AS (
    SELECT walk, 1, event_time FROM walks WHERE stage = 'visited'
    UNION
    SELECT c.walk, stage_no + 1, e.event_time
    FROM chains c JOIN walks e
      ON e.walk = c.walk AND e.stage = {_FUNNEL_STAGES}[stage_no + 1] AND e.event_time > c.event_time
)
"""

CONVERSION_FUNNEL = f"""
WITH RECURSIVE walks AS (
    SELECT visitor_id AS walk, * FROM {IDENTIFIED_EVENTS}
    QUALIFY (max(event_time) OVER ())::DATE - event_time::DATE < 30
),
{_FUNNEL_PATHS_CTE},
reached AS (
    SELECT stage_no, count(DISTINCT walk) AS visitors
    FROM unnest([1, 2, 3, 4, 5]) AS known (stage_no) LEFT JOIN chains USING (stage_no) GROUP BY 1
),
compared AS (SELECT *, (SELECT list(visitors ORDER BY stage_no) FROM reached) AS n FROM reached)
SELECT stage_no, {_FUNNEL_STAGES}[stage_no] AS stage, visitors,
       {percent("visitors", "n[1]")} AS pct_of_initial,
       {percent("n[stage_no - 1] - visitors", "n[stage_no - 1]")} AS drop_off_pct,
       {percent("n[3] - n[5]", "n[3]")} AS cart_abandonment_pct
FROM compared
"""

FUNNEL_BY_TRAFFIC_SOURCE = f"""
WITH RECURSIVE walks AS (
    SELECT visitor_id || ' on ' || event_time::DATE AS walk, * FROM {IDENTIFIED_EVENTS}
),
{_FUNNEL_PATHS_CTE},
depths AS (SELECT walk, max(stage_no) AS depth FROM chains GROUP BY 1),
starts AS (
    SELECT * FROM walks WHERE stage = 'visited'
    QUALIFY row_number() OVER (PARTITION BY walk ORDER BY event_time, event_id) = 1
)
SELECT strftime(event_time, '%Y-%m') AS month, traffic_source, count(*) AS visits,
       count(*) FILTER (depth >= 2) AS viewed, count(*) FILTER (depth >= 3) AS added_to_cart,
       count(*) FILTER (depth >= 4) AS checkout, count(*) FILTER (depth = 5) AS purchased,
       {percent("purchased", "visits")} AS conversion_pct
FROM starts JOIN depths USING (walk) GROUP BY 1, 2
"""

CART_ABANDONMENT = f"""
WITH timed AS {IDENTIFIED_EVENTS},
items AS (
    SELECT visitor_id, event_time::DATE AS cart_date, product_id, max(event_time) AS added
    FROM timed WHERE stage = 'added_to_cart' GROUP BY 1, 2, 3
),
filled AS (
    SELECT visitor_id, cart_date, max(added) AS added, sum(price * 83.5) AS worth
    FROM items LEFT JOIN product_snapshot ON id = product_id GROUP BY 1, 2
),
decided AS (
    SELECT *, NOT EXISTS (
        SELECT 1 FROM timed e
        WHERE e.visitor_id = c.visitor_id AND stage = 'purchased'
          AND event_time > added AND event_time <= added + INTERVAL 24 HOUR
    ) AS abandoned
    FROM filled c
)
SELECT cart_date, count(*) AS carts, count(*) FILTER (abandoned) AS abandoned_carts,
       {percent("abandoned_carts", "carts")} AS abandonment_pct,
       coalesce(sum(worth) FILTER (abandoned), 0) AS lost_value
FROM decided GROUP BY 1
"""

VISITOR_SESSIONS = f"""
WITH gaps AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY visitor_id ORDER BY event_time) AS gap
    FROM {IDENTIFIED_EVENTS}
),
numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTE)
                  OVER (PARTITION BY visitor_id ORDER BY event_time) AS session_no
    FROM gaps
)
SELECT visitor_id, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS event_count, count(*) FILTER (stage = 'viewed') AS product_views,
       count(*) FILTER (stage = 'purchased') > 0 AS purchased
FROM numbered GROUP BY visitor_id, session_no
"""

MONTHLY_TRAFFIC = f"""
WITH months AS (
    SELECT date_trunc('month', session_start) AS first_day, count(*) AS sessions,
           count(DISTINCT visitor_id) AS visitors,
           count(DISTINCT visitor_id) FILTER (purchased) AS buyers
    FROM ({VISITOR_SESSIONS}) GROUP BY 1
)
SELECT strftime(m.first_day, '%Y-%m') AS month, m.sessions, m.visitors, m.buyers,
       {percent("m.buyers", "m.visitors")} AS conversion_pct,
       {percent("m.sessions - earlier.sessions", "earlier.sessions")} AS session_growth_pct
FROM months m LEFT JOIN months earlier ON earlier.first_day + INTERVAL 1 MONTH = m.first_day
"""

UNIQUE_VISITOR_GROUPS = """
WITH RECURSIVE seen AS (
    SELECT DISTINCT visitor_id, customer_id FROM visit_events WHERE visitor_id IS NOT NULL
),
reach (visitor_id, other) AS (
    SELECT visitor_id, visitor_id FROM seen
    UNION
    SELECT accounts.visitor_id, seen.visitor_id
    FROM (
        SELECT DISTINCT reach.visitor_id, customer_id
        FROM reach JOIN seen ON other = seen.visitor_id
    ) accounts
    JOIN seen USING (customer_id)
)
SELECT reach.visitor_id, min(other) AS group_id, count(DISTINCT other) AS group_visitors,
       count(DISTINCT customer_id) AS group_customers
FROM reach JOIN seen ON other = seen.visitor_id GROUP BY 1
"""

_CART_PRODUCT_IDS = "list_distinct(list_transform(cart.products, lambda item: coalesce(item.id, item.product_id)))"

CART_TO_ORDER_CONVERSION = f"""
WITH latest AS (
    SELECT cart.id AS cart_id, cart.user_id AS user_id, fetched_at::DATE AS cart_date,
           {_CART_PRODUCT_IDS} AS products
    FROM {CART_SNAPSHOTS} WHERE cart.id IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY cart.id ORDER BY fetched_at DESC, page_id DESC, place DESC) = 1
),
matches AS (
    SELECT cart_id, count(DISTINCT product_id) AS ordered, min(order_date) AS first_order_date
    FROM (SELECT *, user_id AS customer_id, unnest(products) AS product_id FROM latest)
    JOIN order_history USING (customer_id, product_id)
    WHERE order_date - cart_date BETWEEN 0 AND 7 GROUP BY 1
)
SELECT cart_id, user_id, cart_date, coalesce(len(products), 0) AS cart_products,
       coalesce(ordered, 0) AS ordered_products, first_order_date
FROM latest LEFT JOIN matches USING (cart_id)
"""

FREQUENT_CART_SETS = f"""
WITH RECURSIVE named AS (SELECT * FROM {CART_SNAPSHOTS} WHERE cart.id IS NOT NULL),
contents AS (SELECT DISTINCT cart.id AS cart_id, unnest({_CART_PRODUCT_IDS}) AS product FROM named),
shop AS (SELECT count(DISTINCT cart.id) AS n, greatest(5, n / 10000) AS needed FROM named),
items AS (
    SELECT *, count(*) OVER (PARTITION BY product) / (SELECT n FROM shop) AS chance FROM contents
),
holders (members, cart_id, chance) AS (
    SELECT [product], cart_id, chance FROM items
    UNION ALL
    SELECT list_append(members, product), cart_id, holders.chance * items.chance
    FROM holders JOIN items USING (cart_id) WHERE product > members[-1]
    QUALIFY count(*) OVER (PARTITION BY members, product) >= (SELECT needed FROM shop)
)
SELECT array_to_string(members, ',') AS product_ids, len(members)::INT AS set_size,
       count(*) AS carts, count(*) / (SELECT n FROM shop) / max(chance) AS lift
FROM holders WHERE len(members) > 1 GROUP BY members
"""

PURCHASE_ATTRIBUTION = f"""
WITH touches AS (
    SELECT p.event_id, strftime(p.event_time, '%Y-%m') AS month,
           if(v.event_id IS NULL, p.traffic_source, v.traffic_source) AS traffic_source,
           row_number() OVER (PARTITION BY p.event_id ORDER BY v.event_time, v.event_id) AS place,
           count(*) OVER (PARTITION BY p.event_id) AS places
    FROM {IDENTIFIED_EVENTS} p LEFT JOIN {IDENTIFIED_EVENTS} v
        ON v.visitor_id = p.visitor_id AND v.stage = 'visited'
        AND v.event_time BETWEEN p.event_time - INTERVAL 720 HOURS AND p.event_time
    WHERE p.stage = 'purchased'
)
SELECT month, traffic_source, count(*) FILTER (place = 1) AS first_touch,
       count(*) FILTER (place = places) AS last_touch,
       count(DISTINCT event_id) AS touched_purchases, sum(1 / places) AS linear_credit
FROM touches GROUP BY 1, 2
"""

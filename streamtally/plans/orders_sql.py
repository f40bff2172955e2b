"""Reference SQL (DuckDB dialect) for the order jobs, over the same tables
registered as views under their own names. Each constant states what one job
returns; the tests compare the job with it.

``TYPED_ORDERS`` restates the typing rules: a bare NaN token is read as JSON
null, a quoted "NaN" as NaN; ids keep their text; created_at must be ISO-8601
with an optional offset (none meaning UTC); quantity is the integer part of
trimmed sign-digits-dot-digits text; amounts are decimal number text.
"""

TYPED_ORDERS_CTE = r"""
WITH raw AS (
  SELECT "topic", "partition", "offset", "timestamp", value,
         regexp_replace(TRY(decode(value)), '(:\s*)NaN(\s*[,}])', '\1null\2', 'g') AS t
  FROM order_messages
), obj AS (
  SELECT *, CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END AS ok FROM raw
), cells AS (
  SELECT "topic", "partition", "offset", "timestamp", value,
    CASE WHEN ok THEN t->>'$.order_id' END AS order_id,
    CASE WHEN ok THEN t->>'$.created_at' END AS created_at,
    CASE WHEN ok THEN t->>'$.product_id' END AS product_id,
    CASE WHEN ok THEN t->>'$.quantity' END AS quantity,
    CASE WHEN ok THEN t->>'$.subtotal' END AS subtotal,
    CASE WHEN ok THEN t->>'$.discount' END AS discount,
    CASE WHEN ok THEN t->>'$.total' END AS total,
    CASE WHEN ok THEN t->>'$.tax' END AS tax,
    CASE WHEN ok THEN t->>'$.customer_id' END AS customer_id
  FROM obj
), typed_orders AS (
  SELECT "topic", "partition", "offset", "timestamp", value, order_id,
    CASE WHEN regexp_full_match(created_at, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
         THEN TRY_CAST(created_at AS TIMESTAMPTZ) END AS created_at,
    product_id,
    CASE WHEN regexp_full_match(trim(quantity), '[+-]?\d+(\.\d*)?')
         THEN TRY_CAST(regexp_extract(trim(quantity), '^([+-]?\d+)', 1) AS INTEGER) END AS quantity,
    CASE WHEN subtotal = 'NaN' THEN 'NaN'::DOUBLE
         WHEN regexp_full_match(subtotal, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(subtotal AS DOUBLE) END AS subtotal,
    CASE WHEN discount = 'NaN' THEN 'NaN'::DOUBLE
         WHEN regexp_full_match(discount, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(discount AS DOUBLE) END AS discount,
    CASE WHEN total = 'NaN' THEN 'NaN'::DOUBLE
         WHEN regexp_full_match(total, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(total AS DOUBLE) END AS total,
    CASE WHEN tax = 'NaN' THEN 'NaN'::DOUBLE
         WHEN regexp_full_match(tax, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(tax AS DOUBLE) END AS tax,
    customer_id,
    CASE WHEN regexp_full_match(trim(customer_id), '[+-]?\d+(\.\d*)?')
         THEN TRY_CAST(regexp_extract(trim(customer_id), '^([+-]?\d+)', 1) AS BIGINT) END AS ckey,
    CASE WHEN regexp_full_match(trim(product_id), '[+-]?\d+(\.\d*)?')
         THEN TRY_CAST(regexp_extract(trim(product_id), '^([+-]?\d+)', 1) AS BIGINT) END AS pkey
  FROM cells
), fin AS (
  SELECT *, CASE WHEN NOT isnan(total) THEN total END AS amount FROM typed_orders
), joined AS (
  SELECT o.*, c.source, c.state FROM fin o JOIN customer_dim c ON o.ckey = c.customer_id
)"""

TYPED_ORDERS_SQL = TYPED_ORDERS_CTE + """
SELECT order_id, created_at, product_id, quantity, subtotal, discount, total, tax, customer_id FROM typed_orders
"""

REVENUE_BY_SOURCE_STATE_SQL = TYPED_ORDERS_CTE + """
SELECT source, state, SUM(amount) AS total_sum_amount FROM joined GROUP BY source, state
"""

REVENUE_BY_CLEAN_STATE_SQL = TYPED_ORDERS_CTE + """
SELECT NULLIF(trim(source), '') AS source, NULLIF(upper(trim(state)), '') AS state,
       SUM(amount) AS total_sum_amount
FROM joined GROUP BY 1, 2
"""

DAILY_REVENUE_BY_SOURCE_SQL = TYPED_ORDERS_CTE + """
SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, source,
       CAST(COUNT(*) AS BIGINT) AS orders, SUM(amount) AS revenue
FROM joined WHERE created_at IS NOT NULL GROUP BY 1, 2
"""

HOURLY_REVENUE_WINDOWS_SQL = TYPED_ORDERS_CTE + """
SELECT date_trunc('hour', created_at) AS window_start, source, state,
       CAST(COUNT(*) AS BIGINT) AS orders, SUM(amount) AS total_sum_amount
FROM joined WHERE created_at IS NOT NULL GROUP BY 1, 2, 3
"""

MONTHLY_REVENUE_PIVOT_SQL = TYPED_ORDERS_CTE + """
SELECT CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE) AS month,
  SUM(amount) FILTER (WHERE source = 'Organic') AS "Organic",
  SUM(amount) FILTER (WHERE source = 'Search') AS "Search",
  SUM(amount) FILTER (WHERE source = 'Affiliate') AS "Affiliate",
  SUM(amount) FILTER (WHERE source = 'Social') AS "Social",
  SUM(amount) FILTER (WHERE source = 'Newsletter') AS "Newsletter",
  SUM(amount) FILTER (WHERE source = 'Partner') AS "Partner",
  SUM(amount) AS all_sources
FROM joined WHERE created_at IS NOT NULL GROUP BY 1
"""

REVENUE_ROLLUP_SQL = TYPED_ORDERS_CTE + """
SELECT CAST(2 - GROUPING(source) - GROUPING(state) AS INTEGER) AS level, source, state,
       CAST(COUNT(*) AS BIGINT) AS orders, SUM(amount) AS revenue
FROM joined GROUP BY ROLLUP (source, state)
"""

TOP_CUSTOMERS_BY_REVENUE_SQL = TYPED_ORDERS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, ckey) AS INTEGER) AS rank, ckey AS customer_id,
       orders, revenue
FROM (SELECT ckey, CAST(COUNT(*) AS BIGINT) AS orders, SUM(amount) AS revenue
      FROM fin WHERE ckey IS NOT NULL GROUP BY ckey HAVING SUM(amount) IS NOT NULL)
QUALIFY rank <= 10
"""

ORDERS_WITHOUT_CUSTOMER_SQL = TYPED_ORDERS_CTE + """
SELECT reason, CAST(COUNT(*) AS BIGINT) AS orders, SUM(amount) AS total FROM (
  SELECT CASE WHEN customer_id IS NULL THEN 'null' WHEN ckey IS NULL THEN 'unreadable' ELSE 'unknown' END AS reason,
         amount
  FROM fin o
  WHERE ckey IS NULL OR NOT EXISTS (SELECT 1 FROM customer_dim c WHERE c.customer_id = o.ckey)
) GROUP BY reason
"""

REVENUE_BY_CATEGORY_SQL = TYPED_ORDERS_CTE + """
SELECT p.category, CAST(COUNT(*) AS BIGINT) AS orders, CAST(SUM(o.quantity) AS BIGINT) AS units,
       SUM(o.amount) AS revenue
FROM fin o LEFT JOIN product_catalog p ON o.pkey = p.product_id
GROUP BY p.category
"""

TOP_PRODUCTS_BY_UNITS_SQL = TYPED_ORDERS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY units DESC, pkey) AS INTEGER) AS rank, pkey AS product_id,
       p.title, units
FROM (SELECT pkey, CAST(SUM(quantity) AS BIGINT) AS units FROM fin
      WHERE pkey IS NOT NULL AND quantity IS NOT NULL GROUP BY pkey) u
LEFT JOIN product_catalog p ON p.product_id = u.pkey
QUALIFY rank <= 20
"""

FIRST_ORDER_PREVIEW_SQL = TYPED_ORDERS_CTE + """
SELECT order_id, created_at, product_id, quantity, subtotal, discount, total, tax, customer_id
FROM typed_orders WHERE created_at IS NOT NULL
ORDER BY created_at, "timestamp", "partition", "offset" LIMIT 1
"""

ORDER_MESSAGE_DEDUP_SQL = TYPED_ORDERS_CTE + """
SELECT "partition", "offset", order_id, created_at, total, customer_id, copies FROM (
  SELECT *, CAST(COUNT(*) OVER (PARTITION BY value) AS BIGINT) AS copies,
         row_number() OVER (PARTITION BY value ORDER BY "timestamp", "partition", "offset") AS rn
  FROM typed_orders)
WHERE rn = 1
"""

CUSTOMER_ORDER_GAPS_SQL = TYPED_ORDERS_CTE + """
SELECT ckey AS customer_id, order_id, created_at,
  CAST(row_number() OVER w AS INTEGER) AS seq,
  CAST((epoch_us(created_at) - epoch_us(lag(created_at) OVER w)) // 1000000 AS BIGINT) AS gap_seconds
FROM typed_orders
WHERE ckey IS NOT NULL AND created_at IS NOT NULL AND order_id IS NOT NULL
WINDOW w AS (PARTITION BY ckey ORDER BY created_at, order_id, "partition", "offset")
"""

CUSTOMER_ORDER_SESSIONS_SQL = TYPED_ORDERS_CTE + """
, flagged AS (
  SELECT ckey, created_at, amount, row_number() OVER w AS rn,
    CASE WHEN lag(created_at) OVER w IS NULL
              OR epoch_us(created_at) - epoch_us(lag(created_at) OVER w) > 1800000000 THEN 1 ELSE 0 END AS new_s
  FROM fin WHERE ckey IS NOT NULL AND created_at IS NOT NULL AND order_id IS NOT NULL
  WINDOW w AS (PARTITION BY ckey ORDER BY created_at, order_id, "partition", "offset")
), numbered AS (
  SELECT *, SUM(new_s) OVER (PARTITION BY ckey ORDER BY rn) AS sid FROM flagged
)
SELECT ckey AS customer_id, MIN(created_at) AS session_start,
       MAX(created_at) + INTERVAL 30 MINUTE AS session_end,
       CAST(COUNT(*) AS BIGINT) AS orders, SUM(amount) AS revenue
FROM numbered GROUP BY ckey, sid
"""

MONTHLY_CUSTOMER_COHORTS_SQL = TYPED_ORDERS_CTE + """
, active AS (
  SELECT DISTINCT ckey, CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE) AS month
  FROM typed_orders WHERE ckey IS NOT NULL AND created_at IS NOT NULL AND order_id IS NOT NULL
), firsts AS (SELECT ckey, MIN(month) AS cohort_month FROM active GROUP BY ckey)
SELECT f.cohort_month,
       CAST(date_diff('month', f.cohort_month, a.month) AS INTEGER) AS months_after,
       CAST(COUNT(*) AS BIGINT) AS customers,
       CAST((SELECT COUNT(*) FROM firsts f2 WHERE f2.cohort_month = f.cohort_month) AS BIGINT) AS cohort_size
FROM active a JOIN firsts f USING (ckey) GROUP BY 1, 2
"""

ORDER_EVENT_LAG_SQL = TYPED_ORDERS_CTE + """
SELECT date_trunc('hour', "timestamp") AS hour, CAST(COUNT(*) AS BIGINT) AS records,
  MIN((epoch_us("timestamp") - epoch_us(created_at)) / 1e6) AS min_lag_s,
  MAX((epoch_us("timestamp") - epoch_us(created_at)) / 1e6) AS max_lag_s,
  CAST(COUNT(*) FILTER (WHERE (epoch_us("timestamp") - epoch_us(created_at)) / 1e6 > 3600) AS BIGINT) AS late_over_1h
FROM typed_orders WHERE created_at IS NOT NULL GROUP BY 1
"""

TOPIC_PARTITION_COVERAGE_SQL = """
SELECT topic, "partition", MIN("offset") AS first_offset, MAX("offset") AS last_offset,
  CAST(COUNT(*) AS BIGINT) AS records,
  CAST(MAX("offset") - MIN("offset") + 1 - COUNT(DISTINCT "offset") AS BIGINT) AS missing,
  MIN("timestamp") AS first_ts, MAX("timestamp") AS last_ts
FROM order_messages GROUP BY topic, "partition"
"""

LATE_ORDER_SIDE_OUTPUT_SQL = TYPED_ORDERS_CTE + """
SELECT "partition", "offset", order_id, created_at,
       (epoch_us(prior_max) - epoch_us(created_at)) / 1e6 AS behind_s
FROM (SELECT *, MAX(created_at) OVER (ORDER BY "timestamp", "partition", "offset"
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
      FROM typed_orders)
WHERE created_at IS NOT NULL AND (epoch_us(prior_max) - epoch_us(created_at)) / 1e6 > 3600
"""

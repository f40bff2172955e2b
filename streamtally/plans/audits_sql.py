"""Reference SQL (DuckDB dialect) for the audit and buyer jobs, one constant per job."""

from streamtally.plans.orders_sql import TYPED_ORDERS_CTE

_FIELDS = ("order_id", "created_at", "discount", "product_id", "quantity", "subtotal", "tax", "total", "customer_id")

ORDER_FEED_QUALITY_SQL = TYPED_ORDERS_CTE + ", usable AS (SELECT c.*, o.* FROM (SELECT CAST(timezone('UTC', \"timestamp\") AS DATE) AS day, \"partition\" AS p, \"offset\" AS o, t FROM obj WHERE ok) c JOIN typed_orders o ON p = \"partition\" AND o = \"offset\")" + " UNION ALL ".join(f"""
SELECT day, '{f}' AS field, CAST(COUNT(*) AS BIGINT) AS records, CAST(COUNT(*) FILTER (t->>'$.{f}' IS NULL) AS BIGINT) AS missing,
       CAST(COUNT(*) FILTER (t->>'$.{f}' IS NOT NULL AND {f} IS NULL) AS BIGINT) AS unreadable
FROM usable GROUP BY day
""" for f in _FIELDS)

REVENUE_RESTATEMENT_SQL = TYPED_ORDERS_CTE + """, latest AS (
  SELECT * FROM fin WHERE order_id IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
), once AS (
  SELECT customer_id AS id,
    CASE WHEN COUNT(DISTINCT source) = 1 AND COUNT(source) = COUNT(*) THEN MIN(source) END AS source,
    CASE WHEN COUNT(DISTINCT state) = 1 AND COUNT(state) = COUNT(*) THEN MIN(state) END AS state
  FROM customer_dim GROUP BY customer_id
), restated AS (
  SELECT source, state, COUNT(*) AS orders, SUM(amount) AS restated FROM latest JOIN once ON ckey = id GROUP BY ALL
), reported AS (
  SELECT source, state, SUM(amount) AS reported FROM joined GROUP BY ALL
)
SELECT COALESCE(a.source, b.source) AS source, COALESCE(a.state, b.state) AS state, CAST(COALESCE(orders, 0) AS BIGINT) AS orders, reported, restated
FROM reported a FULL JOIN restated b ON a.source IS NOT DISTINCT FROM b.source AND a.state IS NOT DISTINCT FROM b.state
"""

REVENUE_CHANGELOG_REPLAY_CHECK_SQL = """
WITH keyed AS (
  SELECT run_id, batch_id, CASE WHEN NOT isnan(total) THEN total END AS amount,
    CASE WHEN regexp_full_match(trim(customer_id), '[+-]?\\d+(\\.\\d*)?') THEN TRY_CAST(regexp_extract(trim(customer_id), '^([+-]?\\d+)', 1) AS BIGINT) END AS ckey
  FROM archived_orders
), joined AS (
  SELECT run_id, batch_id, source, state, SUM(amount) AS amount FROM keyed JOIN customer_dim c ON ckey = c.customer_id GROUP BY ALL
), entries AS (
  SELECT t.run_id, t.batch_id, t.source, t.state, entry_id, total_sum_amount AS logged,
    (SELECT SUM(amount) FROM joined j WHERE j.run_id = t.run_id AND j.batch_id <= t.batch_id
      AND j.source IS NOT DISTINCT FROM t.source AND j.state IS NOT DISTINCT FROM t.state) AS recomputed
  FROM archived_totals t
), unlogged AS (
  SELECT run_id, batch_id, source, state, NULL::BIGINT AS entry_id, NULL::DOUBLE AS logged,
    (SELECT SUM(amount) FROM joined k WHERE k.run_id = j.run_id AND k.batch_id <= j.batch_id
      AND k.source IS NOT DISTINCT FROM j.source AND k.state IS NOT DISTINCT FROM j.state) AS recomputed
  FROM joined j WHERE NOT EXISTS (SELECT 1 FROM archived_totals t WHERE t.run_id = j.run_id AND t.batch_id = j.batch_id
      AND j.source IS NOT DISTINCT FROM t.source AND j.state IS NOT DISTINCT FROM t.state)
)
SELECT * FROM entries WHERE (logged IS NULL) <> (recomputed IS NULL) OR isnan(logged) OR abs(logged - recomputed) > 0.01
UNION ALL SELECT * FROM unlogged
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = TYPED_ORDERS_CTE + """, baskets AS (
  SELECT DISTINCT ckey, pkey FROM typed_orders WHERE ckey IS NOT NULL AND pkey IS NOT NULL
), pairs AS (
  SELECT a.pkey AS product_id, b.pkey AS companion_id, COUNT(*) AS buyers_both FROM baskets a JOIN baskets b ON a.ckey = b.ckey AND a.pkey <> b.pkey GROUP BY ALL
)
SELECT product_id, CAST(ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY buyers_both DESC, companion_id) AS INTEGER) AS rank, companion_id,
       buyers, buyers_both, buyers_both / buyers AS share
FROM pairs JOIN (SELECT pkey AS product_id, COUNT(*) AS buyers FROM baskets GROUP BY pkey) USING (product_id)
QUALIFY rank <= 5
"""

"""Reference SQL (DuckDB dialect) for the changelog, catalogue and customer jobs.

NaN tests look at the value's text: for some NaN bit patterns stored in Parquet
DuckDB's isnan() and its equality with 'NaN' are both false."""

CHANGELOG_RUNS_CTE = """
WITH writes AS (SELECT DISTINCT processed_at, batch_id FROM totals_changelog),
flagged AS (
  SELECT *, CASE WHEN batch_id < lag(batch_id) OVER (ORDER BY processed_at, batch_id) THEN 1 ELSE 0 END AS r
  FROM writes),
runs AS (
  SELECT processed_at, batch_id,
         CAST(1 + SUM(r) OVER (ORDER BY processed_at, batch_id ROWS UNBOUNDED PRECEDING) AS INTEGER) AS run
  FROM flagged),
with_runs AS (SELECT t.*, runs.run FROM totals_changelog t JOIN runs USING (processed_at, batch_id)),
kept AS (
  SELECT * FROM with_runs
  QUALIFY processed_at = MIN(processed_at) OVER (PARTITION BY run, batch_id))"""

CURRENT_TOTALS_FROM_CHANGELOG_SQL = CHANGELOG_RUNS_CTE + """
SELECT source, state, arg_max(total_sum_amount, batch_id) AS total_sum_amount, MAX(batch_id) AS batch_id
FROM with_runs WHERE run = (SELECT MAX(run) FROM runs) GROUP BY source, state
"""

CHANGELOG_REPLAY_DEDUP_SQL = CHANGELOG_RUNS_CTE + """
SELECT source, state, total_sum_amount, processed_at, batch_id, run FROM kept
"""

CHANGELOG_REGRESSIONS_SQL = CHANGELOG_RUNS_CTE + """
SELECT run, source, state, batch_id, previous, total_sum_amount AS current FROM (
  SELECT *, lag(total_sum_amount) OVER (PARTITION BY run, source, state ORDER BY batch_id) AS previous FROM kept)
WHERE previous IS NOT NULL AND total_sum_amount IS NOT NULL
  AND ((lower(CAST(total_sum_amount AS VARCHAR)) LIKE '%nan' AND lower(CAST(previous AS VARCHAR)) NOT LIKE '%nan')
       OR (lower(CAST(total_sum_amount AS VARCHAR)) NOT LIKE '%nan'
           AND lower(CAST(previous AS VARCHAR)) NOT LIKE '%nan' AND total_sum_amount < previous))
"""

CUSTOMER_DUPLICATE_IDS_SQL = """
SELECT customer_id, CAST(SUM(n) AS BIGINT) AS rows, CAST(COUNT(*) AS BIGINT) AS distinct_rows,
       COUNT(*) > 1 AS conflicting
FROM (SELECT customer_id, COUNT(*) AS n FROM customer_dim
      GROUP BY customer_id, name, email, source, state, city, signed_up_at)
GROUP BY customer_id HAVING SUM(n) >= 2
"""

PRODUCT_PRICE_BY_CATEGORY_SQL = """
SELECT category, CAST(COUNT(*) AS BIGINT) AS products, MIN(price) AS min_price, MAX(price) AS max_price,
       AVG(price) AS avg_price, CAST(COUNT(*) FILTER (WHERE rating > 0.0) AS BIGINT) AS rated,
       AVG(rating) FILTER (WHERE rating > 0.0) AS avg_rating
FROM product_catalog GROUP BY category
"""

PRODUCT_CATALOG_LOAD_SQL = r"""
SELECT product_id, category,
  CASE WHEN regexp_full_match(created_at, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
       THEN TRY_CAST(created_at AS TIMESTAMPTZ) END AS created_at,
  ean, price, rating, title, vendor
FROM product_catalog
"""

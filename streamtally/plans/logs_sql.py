"""Reference SQL (DuckDB dialect) for the access-log jobs, over the same tables
registered as views under their own names (session time zone UTC)."""

PARSED_ACCESS_CTE = r"""
WITH lines AS (
  SELECT received_at, host, regexp_replace(line, '\r$', '') AS l FROM access_log_lines
), matched AS (
  SELECT *, COALESCE(regexp_full_match(l, '\S+ level=\S+ method=\S+ url=\S+ status=\d{3} duration=\d+ms'), false) AS ok
  FROM lines
), parsed AS (
  SELECT received_at, host, ok,
    CASE WHEN ok AND regexp_full_match(split_part(l, ' ', 1),
                                       '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
         THEN TRY_CAST(split_part(l, ' ', 1) AS TIMESTAMPTZ) END AS ts,
    CASE WHEN ok THEN substr(split_part(l, ' ', 2), 7) END AS level,
    CASE WHEN ok THEN substr(split_part(l, ' ', 3), 8) END AS method,
    CASE WHEN ok THEN substr(split_part(l, ' ', 4), 5) END AS url,
    CASE WHEN ok THEN TRY_CAST(substr(split_part(l, ' ', 5), 8) AS INTEGER) END AS status,
    CASE WHEN ok THEN TRY_CAST(regexp_extract(split_part(l, ' ', 6), '^duration=(\d+)ms$', 1) AS BIGINT) END AS duration_ms
  FROM matched
), reqs AS (
  SELECT * FROM parsed WHERE ok AND ts IS NOT NULL
)"""

ACCESS_LOG_DEDUP_SQL = """
SELECT host, line, MIN(received_at) AS received_at, CAST(COUNT(*) AS BIGINT) AS copies
FROM access_log_lines GROUP BY host, line
"""

LATE_ACCESS_LINES_SQL = PARSED_ACCESS_CTE + """
SELECT received_at, host, ts, (epoch_us(received_at) - epoch_us(ts)) / 1e6 AS delay_s
FROM reqs WHERE (epoch_us(received_at) - epoch_us(ts)) / 1e6 > 60
"""

TRAFFIC_PROFILE_SQL = PARSED_ACCESS_CTE + """
SELECT CAST(COUNT(*) AS BIGINT) AS requests,
  CASE WHEN MAX(epoch_us(ts)) - MIN(epoch_us(ts)) > 0
       THEN COUNT(*) / ((MAX(epoch_us(ts)) - MIN(epoch_us(ts))) / 1e6) END AS per_second,
  COUNT(*) FILTER (WHERE status NOT BETWEEN 200 AND 299) / COUNT(*) AS failure_rate,
  COUNT(*) FILTER (WHERE method = 'GET') / COUNT(*) AS get_share,
  AVG(duration_ms) FILTER (WHERE method = 'GET') AS get_mean_ms,
  AVG(duration_ms) FILTER (WHERE method = 'POST') AS post_mean_ms
FROM reqs
"""

TRAFFIC_PROFILE_HOURLY_SQL = PARSED_ACCESS_CTE + """
SELECT date_trunc('hour', ts) AS hour, host, CAST(COUNT(*) AS BIGINT) AS requests,
  COUNT(*) / 3600.0 AS per_second,
  COUNT(*) FILTER (WHERE status NOT BETWEEN 200 AND 299) / COUNT(*) AS failure_rate,
  COUNT(*) FILTER (WHERE method = 'GET') / COUNT(*) AS get_share,
  AVG(duration_ms) FILTER (WHERE method = 'GET') AS get_mean_ms,
  AVG(duration_ms) FILTER (WHERE method = 'POST') AS post_mean_ms
FROM reqs GROUP BY 1, 2
"""

REQUEST_METRICS_5S_SQL = PARSED_ACCESS_CTE + """
SELECT to_timestamp((epoch_us(ts) // 5000000) * 5) AS window_start, method, status,
       CAST(COUNT(*) AS BIGINT) AS requests, CAST(SUM(duration_ms) AS BIGINT) AS duration_ms
FROM reqs GROUP BY 1, 2, 3
"""

REQUEST_METRICS_HOURLY_SQL = PARSED_ACCESS_CTE + """
SELECT date_trunc('hour', ts) AS window_start, date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end,
       method, status, CAST(COUNT(*) AS BIGINT) AS requests, CAST(SUM(duration_ms) AS BIGINT) AS duration_ms
FROM reqs GROUP BY 1, 2, 3, 4
"""

DURATION_HISTOGRAM_SQL = PARSED_ACCESS_CTE + """
SELECT p.method, b.le,
       CAST(COUNT(*) FILTER (WHERE b.le IS NULL OR p.duration_ms <= b.le) AS BIGINT) AS requests
FROM (SELECT * FROM parsed WHERE ok AND duration_ms IS NOT NULL) p
CROSS JOIN (SELECT unnest([5, 10, 25, 50, 100, 250, 500, 1000, 2500, 5000, 10000, NULL]::BIGINT[]) AS le) b
GROUP BY p.method, b.le
"""

ERROR_RATE_ALERT_WINDOWS_SQL = PARSED_ACCESS_CTE + """
SELECT window_start, requests, failures, failures / requests AS failure_rate FROM (
  SELECT to_timestamp((epoch_us(ts) // 300000000) * 300) AS window_start, CAST(COUNT(*) AS BIGINT) AS requests,
         CAST(COUNT(*) FILTER (WHERE status NOT BETWEEN 200 AND 299) AS BIGINT) AS failures
  FROM reqs GROUP BY 1)
WHERE requests >= 20 AND failures / requests > 0.10
"""

STORE_ERROR_RATE_BY_ROUTE_SQL = """
SELECT date_trunc('hour', received_at) AS hour, route, backend, CAST(COUNT(*) AS BIGINT) AS replies,
       CAST(COUNT(*) FILTER (WHERE status NOT BETWEEN 200 AND 299) AS BIGINT) AS failures,
       COUNT(*) FILTER (WHERE status NOT BETWEEN 200 AND 299) / COUNT(*) AS failure_rate
FROM store_replies GROUP BY 1, 2, 3
"""

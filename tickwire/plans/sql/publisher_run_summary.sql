WITH current_records AS (
  SELECT * FROM (
    SELECT *, CASE WHEN regexp_full_match(CH_TIMESTAMP, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   THEN CAST(try_strptime(CH_TIMESTAMP, '%Y-%m-%d') AS DATE) END AS day
    FROM vendor_history
  )
  WHERE day IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY CH_SYMBOL, CH_SERIES, day
                             ORDER BY updated_at DESC, record_id DESC) = 1
),
per_request AS (
  SELECT r.request_id, r.run_id, r.symbol, r.requested_at, count(c.day) AS days
  FROM publish_requests r
  LEFT JOIN current_records c
    ON c.CH_SYMBOL = r.symbol AND c.CH_SERIES = r.series
   AND c.day BETWEEN CAST(try_strptime(r.start_date, '%d-%m-%Y') AS DATE)
                 AND CAST(try_strptime(r.end_date, '%d-%m-%Y') AS DATE)
  GROUP BY r.request_id, r.run_id, r.symbol, r.requested_at
)
SELECT run_id, count(*) AS requests, count(DISTINCT symbol) AS symbols, sum(days) AS messages,
       count(*) FILTER (WHERE days = 0) AS empty_requests,
       min(requested_at) AS first_requested_at, max(requested_at) AS last_requested_at
FROM per_request
GROUP BY run_id

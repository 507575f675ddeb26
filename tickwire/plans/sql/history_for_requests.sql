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
requests AS (
  SELECT *, CAST(try_strptime(start_date, '%d-%m-%Y') AS DATE) AS first_day,
            CAST(try_strptime(end_date, '%d-%m-%Y') AS DATE) AS last_day
  FROM publish_requests
)
SELECT r.request_id, r.run_id, r.symbol, c.day AS date, c.record_id,
       c.CH_OPENING_PRICE AS open, c.CH_TRADE_HIGH_PRICE AS high, c.CH_TRADE_LOW_PRICE AS low,
       c.CH_CLOSING_PRICE AS close, c.VWAP AS vwap
FROM requests r
JOIN current_records c ON c.CH_SYMBOL = r.symbol AND c.CH_SERIES = r.series
                      AND c.day BETWEEN r.first_day AND r.last_day

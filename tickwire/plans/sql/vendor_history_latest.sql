WITH days AS (
  SELECT *, CASE WHEN regexp_full_match(CH_TIMESTAMP, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN CAST(try_strptime(CH_TIMESTAMP, '%Y-%m-%d') AS DATE) END AS day
  FROM vendor_history
)
SELECT CH_SYMBOL AS symbol, CH_SERIES AS series, day AS date, record_id,
       CH_OPENING_PRICE AS open, CH_TRADE_HIGH_PRICE AS high, CH_TRADE_LOW_PRICE AS low,
       CH_CLOSING_PRICE AS close, VWAP AS vwap, updated_at
FROM days
WHERE day IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY CH_SYMBOL, CH_SERIES, day
                           ORDER BY updated_at DESC, record_id DESC) = 1

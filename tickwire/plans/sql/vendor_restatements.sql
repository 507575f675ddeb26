WITH records AS (
  SELECT CH_SYMBOL, CH_SERIES, record_id, updated_at, CH_CLOSING_PRICE AS close,
         CAST(try_strptime(CH_TIMESTAMP, '%Y-%m-%d') AS DATE) AS day
  FROM vendor_history
  WHERE regexp_full_match(CH_TIMESTAMP, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  QUALIFY row_number() OVER (PARTITION BY record_id) = 1
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY CH_SYMBOL, CH_SERIES, day
                               ORDER BY updated_at DESC, record_id DESC) AS rn
  FROM records WHERE day IS NOT NULL
)
SELECT o.CH_SYMBOL AS symbol, o.CH_SERIES AS series, o.day AS date, o.record_id, o.updated_at,
       o.close, c.record_id AS current_record_id, c.close AS current_close
FROM ranked o
JOIN ranked c ON c.rn = 1 AND o.CH_SYMBOL = c.CH_SYMBOL AND o.CH_SERIES = c.CH_SERIES
             AND o.day = c.day
WHERE o.rn > 1

SELECT record_id, CH_SYMBOL AS symbol, CH_SERIES AS series,
       CASE WHEN regexp_full_match(CH_TIMESTAMP, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(CH_TIMESTAMP, '%Y-%m-%d') AS DATE) END AS date,
       CH_OPENING_PRICE AS open, CH_TRADE_HIGH_PRICE AS high, CH_TRADE_LOW_PRICE AS low,
       CH_CLOSING_PRICE AS close, VWAP AS vwap
FROM vendor_history
QUALIFY row_number() OVER (PARTITION BY record_id) = 1

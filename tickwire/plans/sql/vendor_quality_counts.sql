SELECT CH_SERIES AS series, count(*) AS records,
       count(*) FILTER (WHERE CH_OPENING_PRICE IS NULL) AS null_open,
       count(*) FILTER (WHERE CH_TRADE_HIGH_PRICE IS NULL) AS null_high,
       count(*) FILTER (WHERE CH_TRADE_LOW_PRICE IS NULL) AS null_low,
       count(*) FILTER (WHERE CH_CLOSING_PRICE IS NULL) AS null_close,
       count(*) FILTER (WHERE VWAP IS NULL) AS null_vwap,
       count(*) FILTER (WHERE NOT coalesce(regexp_full_match(CH_TIMESTAMP, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                           AND try_strptime(CH_TIMESTAMP, '%Y-%m-%d') IS NOT NULL, false)) AS bad_day,
       count(*) FILTER (WHERE regexp_matches(CH_SYMBOL, '^\s|\s$')) AS padded_symbol
FROM (SELECT * FROM vendor_history QUALIFY row_number() OVER (PARTITION BY record_id) = 1)
GROUP BY CH_SERIES

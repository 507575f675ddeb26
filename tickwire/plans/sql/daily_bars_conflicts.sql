SELECT symbol, date, count(*) AS "rows",
       count(DISTINCT struct_pack(open, high, low, close, vwap)) AS versions,
       min(close) FILTER (WHERE NOT isnan(close)) AS min_close,
       max(close) FILTER (WHERE NOT isnan(close)) AS max_close
FROM daily_bars
WHERE symbol IS NOT NULL AND date IS NOT NULL
GROUP BY symbol, date
HAVING count(DISTINCT struct_pack(open, high, low, close, vwap)) > 1

SELECT DISTINCT symbol, date, open, high, low, close, vwap
FROM daily_bars

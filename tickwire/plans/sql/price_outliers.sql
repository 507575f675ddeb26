-- Closes far from those around them, with medians taken over lists of neighbours.
WITH current AS (
  SELECT CH_SYMBOL AS symbol, CH_SERIES AS series, try_strptime(CH_TIMESTAMP, '%Y-%m-%d')::DATE AS date, CH_CLOSING_PRICE AS close
  FROM vendor_series
  WHERE regexp_full_match(CH_TIMESTAMP, '\d{4}-\d{2}-\d{2}') AND try_strptime(CH_TIMESTAMP, '%Y-%m-%d') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, series, date ORDER BY updated_at DESC, record_id DESC) = 1
), seen AS (
  SELECT *, list(close) OVER (days ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS before,
         list(close) OVER (days ROWS BETWEEN 1 FOLLOWING AND 10 FOLLOWING) AS after
  FROM current WHERE close > 0 AND isfinite(close)
  WINDOW days AS (PARTITION BY symbol, series ORDER BY date)
), medians AS (
  SELECT *, CASE WHEN len(before) = 10 AND len(after) = 10 THEN list_median(before) END AS before_median,
         CASE WHEN len(before) = 10 AND len(after) = 10 THEN list_median(after) END AS after_median
  FROM seen
), deviations AS (
  SELECT *, list_median(list_transform(before, lambda c: abs(c - before_median))) AS before_deviation,
         list_median(list_transform(after, lambda c: abs(c - after_median))) AS after_deviation
  FROM medians
), judged AS (
  SELECT *, coalesce(abs(close - before_median) > greatest(6 * before_deviation, 0.2 * before_median), false) AS far_before,
         coalesce(abs(close - after_median) > greatest(6 * after_deviation, 0.2 * after_median), false) AS far_after
  FROM deviations
), levels AS (
  SELECT *, last_value(CASE WHEN NOT (far_before AND far_after) THEN close END IGNORE NULLS)
            OVER (PARTITION BY symbol, series ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS level
  FROM judged
)
SELECT symbol, series, date, CASE WHEN far_after THEN 'spike' ELSE 'shift' END AS kind, close, before_median, after_median
FROM levels
WHERE far_before AND (far_after OR abs(level - after_median) > greatest(6 * after_deviation, 0.2 * after_median))

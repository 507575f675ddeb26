-- For each request and day, the row sent last among those loaded by then.
SELECT r.request_id, l.date, r.symbol, r.requested_at, l.row_id, l.loaded_at, l.open, l.high, l.low, l.close, l.vwap
FROM publish_requests r
JOIN bar_loads l
  ON l.symbol = r.symbol AND l.loaded_at <= r.requested_at
 AND l.date BETWEEN strptime(r.start_date, '%d-%m-%Y')::DATE AND strptime(r.end_date, '%d-%m-%Y')::DATE
QUALIFY row_number() OVER (PARTITION BY r.request_id, l.date ORDER BY l.sent_at DESC, l.row_id DESC) = 1

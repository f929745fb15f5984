-- Clean ticks inside a regular session of their instrument's venue.
-- Times are returned as UTC without a zone, like Spark's timestamps.
SELECT * REPLACE (timezone('UTC', ts) AS ts) FROM (
WITH clean AS (
  SELECT DISTINCT ON (tick_id) tick_id, symbol, ts, price, size, venue, received_at
  FROM ticks
  WHERE price IS NOT NULL AND NOT isnan(price) AND price > 0 AND size IS NOT NULL AND size > 0
)
SELECT c.tick_id, c.symbol, c.ts, c.price, c.size, c.venue, s.session_id, s.trade_date
FROM clean c JOIN instruments i USING (symbol)
JOIN trading_sessions s ON s.exchange = i.exchange AND s.open_at <= c.ts AND c.ts < s.close_at
) t

-- One-minute OHLCV bars per symbol from clean ticks.
-- Times are returned as UTC without a zone, like Spark's timestamps.
SELECT * REPLACE (timezone('UTC', bar_start) AS bar_start) FROM (
WITH clean AS (
  SELECT DISTINCT ON (tick_id) tick_id, symbol, ts, price, size, venue, received_at
  FROM ticks
  WHERE price IS NOT NULL AND NOT isnan(price) AND price > 0 AND size IS NOT NULL AND size > 0
), tbars AS (
  SELECT symbol, time_bucket(INTERVAL '1 minute', ts) AS bar_start,
         arg_min(price, {'t': ts, 'i': tick_id}) AS open, max(price) AS high,
         min(price) AS low, arg_max(price, {'t': ts, 'i': tick_id}) AS close,
         sum(size) AS volume, count(*) AS trades
  FROM clean GROUP BY ALL
)
SELECT * FROM tbars
) t

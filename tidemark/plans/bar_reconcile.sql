-- Tick-built bars against the provider's latest bars per symbol and minute.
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
), feed AS (
  SELECT delivery_id, upper(trim(symbol, ' ' || chr(9))) AS symbol, datetime,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close,
         CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume,
         arrived_at
  FROM bar_feed
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, datetime
                               ORDER BY arrived_at DESC, delivery_id DESC) AS rn,
         count(*) OVER (PARTITION BY symbol, datetime) AS deliveries
  FROM feed
), latest AS (
  SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
)
SELECT coalesce(t.symbol, l.symbol) AS symbol, coalesce(t.bar_start, l.datetime) AS bar_start,
       CASE WHEN t.symbol IS NOT NULL AND l.symbol IS NOT NULL THEN 'both'
            WHEN t.symbol IS NOT NULL THEN 'ticks_only' ELSE 'feed_only' END AS status,
       t.close AS tick_close, l.close AS feed_close,
       CASE WHEN l.close <> 0 THEN abs(l.close - t.close) / abs(l.close) END AS rel_diff,
       CASE WHEN l.close <> 0 THEN abs(l.close - t.close) / abs(l.close) END > 0.005 AS mismatch,
       t.volume AS tick_volume, l.volume AS feed_volume
FROM tbars t FULL OUTER JOIN latest l ON t.symbol = l.symbol AND t.bar_start = l.datetime
) t

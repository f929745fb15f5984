-- Per listed instrument: tick and bar coverage and whether it is watched.
-- Times are returned as UTC without a zone, like Spark's timestamps.
SELECT * REPLACE (timezone('UTC', first_tick) AS first_tick, timezone('UTC', last_tick) AS last_tick, timezone('UTC', first_bar) AS first_bar, timezone('UTC', last_bar) AS last_bar) FROM (
WITH clean AS (
  SELECT DISTINCT ON (tick_id) tick_id, symbol, ts, price, size, venue, received_at
  FROM ticks
  WHERE price IS NOT NULL AND NOT isnan(price) AND price > 0 AND size IS NOT NULL AND size > 0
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
), t AS (
  SELECT symbol, count(*) AS ticks, min(ts) AS first_tick, max(ts) AS last_tick FROM clean GROUP BY 1
), b AS (
  SELECT symbol, count(*) AS bars, min(datetime) AS first_bar, max(datetime) AS last_bar,
         count(DISTINCT CAST(datetime AS DATE)) AS bar_days FROM latest GROUP BY 1
)
SELECT i.symbol, i.exchange, coalesce(t.ticks, 0) AS ticks, t.first_tick, t.last_tick,
       coalesce(b.bars, 0) AS bars, b.first_bar, b.last_bar, coalesce(b.bar_days, 0) AS bar_days,
       i.symbol IN (SELECT upper(trim(symbol, ' ' || chr(9))) FROM watchlist) AS watched
FROM instruments i LEFT JOIN t USING (symbol) LEFT JOIN b USING (symbol)
) t

-- One-minute bars without trades priced far off their neighbours.
-- Times are returned as UTC without a zone, like Spark's timestamps.
SELECT * REPLACE (timezone('UTC', bar_start) AS bar_start) FROM (
WITH clean AS (
  SELECT DISTINCT ON (tick_id) tick_id, symbol, ts, price, size, venue, received_at
  FROM ticks
  WHERE price IS NOT NULL AND NOT isnan(price) AND price > 0 AND size IS NOT NULL AND size > 0
), near AS (
  SELECT *, median(price) OVER around AS reference, count(*) OVER around AS n
  FROM clean WINDOW around AS (PARTITION BY symbol ORDER BY ts, tick_id
                               ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING EXCLUDE CURRENT ROW)
), judged AS (
  SELECT *, coalesce(n >= 3 AND (price > 2 * reference OR price < reference / 2), false) AS bad FROM near
)
SELECT symbol, time_bucket(INTERVAL '1 minute', ts) AS bar_start,
       arg_min(price, {'t': ts, 'i': tick_id}) FILTER (NOT bad) AS open, max(price) FILTER (NOT bad) AS high,
       min(price) FILTER (NOT bad) AS low, arg_max(price, {'t': ts, 'i': tick_id}) FILTER (NOT bad) AS close,
       sum(size) FILTER (NOT bad) AS volume, count(*) FILTER (NOT bad) AS trades, count(*) FILTER (bad) AS removed
FROM judged GROUP BY ALL HAVING count(*) FILTER (NOT bad) > 0
) t

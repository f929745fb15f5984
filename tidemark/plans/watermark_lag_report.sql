-- Per symbol: lag of its newest bar behind the feed's newest bar, and late
-- deliveries under the shared watermark and under the symbol's own.
-- Times are returned as UTC without a zone, like Spark's timestamps.
SELECT * REPLACE (timezone('UTC', newest_bar) AS newest_bar) FROM (
WITH feed AS (
  SELECT delivery_id, upper(trim(symbol, ' ' || chr(9))) AS symbol, datetime,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close,
         CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume,
         arrived_at
  FROM bar_feed
), w AS (
  SELECT *,
         max(datetime) OVER (ORDER BY arrived_at, delivery_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 2 MINUTE AS wm_shared,
         max(datetime) OVER (PARTITION BY symbol ORDER BY arrived_at, delivery_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 2 MINUTE AS wm_own
  FROM feed
)
SELECT symbol, count(*) AS deliveries, max(datetime) AS newest_bar,
       (epoch_us((SELECT max(datetime) FROM feed)) - epoch_us(max(datetime))) / 60000000.0 AS lag_minutes,
       count(*) FILTER (WHERE datetime + INTERVAL 1 MINUTE <= wm_shared) AS late_shared,
       count(*) FILTER (WHERE datetime + INTERVAL 1 MINUTE <= wm_own) AS late_own
FROM w GROUP BY symbol
) t

-- Deliveries that arrived after the watermark closed one of their windows.
-- Times are returned as UTC without a zone, like Spark's timestamps.
SELECT * REPLACE (timezone('UTC', datetime) AS datetime, timezone('UTC', arrived_at) AS arrived_at, timezone('UTC', watermark) AS watermark) FROM (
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
  SELECT *, max(datetime) OVER (ORDER BY arrived_at, delivery_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            - INTERVAL 2 MINUTE AS watermark
  FROM feed
)
SELECT delivery_id, symbol, datetime, arrived_at, watermark,
       ((epoch_us(watermark) - epoch_us(datetime)) // 1000000)::BIGINT AS lateness_seconds,
       least(5, (epoch_us(watermark) - epoch_us(time_bucket(INTERVAL 1 MINUTE, datetime)))
                // 60000000)::INTEGER AS closed_windows
FROM w WHERE datetime + INTERVAL 1 MINUTE <= watermark
) t

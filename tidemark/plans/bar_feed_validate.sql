-- Every delivered bar with its first failing validation rule.
-- Times are returned as UTC without a zone, like Spark's timestamps.
SELECT * REPLACE (timezone('UTC', datetime) AS datetime, timezone('UTC', arrived_at) AS arrived_at) FROM (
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
)
SELECT f.delivery_id, f.symbol, f.datetime, f.open, f.high, f.low, f.close, f.adj_close,
       f.volume, f.arrived_at,
       CASE WHEN f.close IS NULL THEN 'close_missing'
            WHEN f.close <= 0 THEN 'close_not_positive'
            WHEN f.high IS NOT NULL AND f.low IS NOT NULL AND f.high < f.low THEN 'high_below_low'
            WHEN f.volume < 0 THEN 'volume_negative'
            WHEN f.symbol NOT IN (SELECT symbol FROM instruments) THEN 'unknown_symbol'
       END IS NULL AS valid,
       CASE WHEN f.close IS NULL THEN 'close_missing'
            WHEN f.close <= 0 THEN 'close_not_positive'
            WHEN f.high IS NOT NULL AND f.low IS NOT NULL AND f.high < f.low THEN 'high_below_low'
            WHEN f.volume < 0 THEN 'volume_negative'
            WHEN f.symbol NOT IN (SELECT symbol FROM instruments) THEN 'unknown_symbol'
       END AS reason
FROM feed f
) t

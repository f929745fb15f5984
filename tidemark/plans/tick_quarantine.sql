-- Distinct ticks dropped by the cleaner, with the first failing rule.
-- Times are returned as UTC without a zone, like Spark's timestamps.
SELECT * REPLACE (timezone('UTC', ts) AS ts, timezone('UTC', received_at) AS received_at) FROM (
WITH d AS (
  SELECT DISTINCT ON (tick_id) tick_id, symbol, ts, price, size, venue, received_at FROM ticks
)
SELECT *, CASE WHEN price IS NULL OR isnan(price) THEN 'price_missing'
               WHEN price <= 0 THEN 'price_not_positive'
               WHEN size IS NULL THEN 'size_missing'
               WHEN size <= 0 THEN 'size_not_positive' END AS reason
FROM d
WHERE price IS NULL OR isnan(price) OR price <= 0 OR size IS NULL OR size <= 0
) t

-- Per symbol and UTC day: how late and how often repeated the feed delivered.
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
), d AS (
  SELECT *, CAST(datetime AS DATE) AS trade_date,
         (epoch_us(arrived_at) - epoch_us(datetime) - 60000000) / 1e6 AS delay
  FROM feed
)
SELECT symbol, trade_date, count(*) AS deliveries, count(DISTINCT datetime) AS bars,
       count(*) - count(DISTINCT delivery_id) AS repeats,
       count(DISTINCT delivery_id) - count(DISTINCT datetime) AS revisions,
       avg(delay) AS mean_delay_seconds, max(delay) AS max_delay_seconds,
       count(*) FILTER (WHERE delay > 120) AS late
FROM d GROUP BY symbol, trade_date

-- Per symbol and UTC day: summary statistics of the close of the latest bars.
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
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, datetime
                               ORDER BY arrived_at DESC, delivery_id DESC) AS rn,
         count(*) OVER (PARTITION BY symbol, datetime) AS deliveries
  FROM feed
), latest AS (
  SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
)
SELECT symbol, CAST(datetime AS DATE) AS trade_date, count(*) AS bars,
       arg_min(close, datetime) AS first_close, arg_max(close, datetime) AS last_close,
       avg(close) AS mean_close, stddev_samp(close) AS std_close,
       min(close) AS min_close, max(close) AS max_close,
       CASE WHEN arg_min(close, datetime) <> 0 THEN
            100 * (arg_max(close, datetime) - arg_min(close, datetime)) / arg_min(close, datetime)
       END AS change_pct,
       coalesce(sum(volume), 0) AS volume
FROM latest WHERE close IS NOT NULL GROUP BY ALL

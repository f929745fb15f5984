-- Per symbol and 5-minute window sliding by 1 minute over every delivered bar.
-- Times are returned as UTC without a zone, like Spark's timestamps.
SELECT * REPLACE (timezone('UTC', window_start) AS window_start, timezone('UTC', window_end) AS window_end) FROM (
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
), expanded AS (
  SELECT symbol, datetime, delivery_id, close,
         time_bucket(INTERVAL '1 minute', datetime) - i * INTERVAL '1 minute' AS window_start
  FROM feed, range(0, 5) r(i)
)
SELECT symbol, window_start, window_start + INTERVAL 5 MINUTE AS window_end,
       count(close) AS n_obs, avg(close) AS mean_close, stddev_samp(close) AS std_close,
       arg_max_null(close, {'t': datetime, 'd': delivery_id}) AS latest_close,
       coalesce(list(close ORDER BY datetime, delivery_id) FILTER (WHERE close IS NOT NULL),
                []::DOUBLE[]) AS closes
FROM expanded GROUP BY symbol, window_start
) t

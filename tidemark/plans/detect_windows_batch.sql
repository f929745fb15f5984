-- Combined detector over the latest bar revisions, 5-minute windows sliding by 1.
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
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, datetime
                               ORDER BY arrived_at DESC, delivery_id DESC) AS rn,
         count(*) OVER (PARTITION BY symbol, datetime) AS deliveries
  FROM feed
), latest AS (
  SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
), expanded AS (
  SELECT symbol, datetime AS t, 0 AS s, close AS x,
         time_bucket(INTERVAL '1 minute', datetime) - i * INTERVAL '1 minute' AS window_start
  FROM latest, range(0, 5) r(i)
), stats AS (
  SELECT symbol, window_start, count(x) AS n_obs, avg(x) AS mean_close,
         stddev_samp(x) AS sd, arg_max_null(x, {'t': t, 's': s}) AS latest_close,
         list_reduce(list(x ORDER BY t, s) FILTER (WHERE x IS NOT NULL),
                     lambda e, v: 0.3::DOUBLE * v + 0.7::DOUBLE * e) AS ewma
  FROM expanded GROUP BY symbol, window_start
)
SELECT symbol, window_start, window_start + INTERVAL 5 MINUTE AS window_end,
       latest_close, ewma,
       CASE WHEN sd <> 0 THEN (latest_close - mean_close) / sd END AS z_score,
       abs(CASE WHEN sd <> 0 THEN (latest_close - mean_close) / sd END) > 2 AS is_z_anomaly,
       mean_close + 2 * sd AS upper_band,
       mean_close - 2 * sd AS lower_band,
       CASE WHEN latest_close IS NOT NULL AND sd IS NOT NULL THEN
            mean_close + 2 * sd > mean_close - 2 * sd
            AND (latest_close > mean_close + 2 * sd OR latest_close < mean_close - 2 * sd)
       END AS is_band_anomaly,
       n_obs
FROM stats
) t

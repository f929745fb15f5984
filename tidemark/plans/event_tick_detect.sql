-- Every event as a tick, 5-hour windows sliding by one hour.
WITH ticks AS (
  SELECT event_type AS k, ts AS t, event_id AS s, value AS x FROM events
), expanded AS (
  SELECT k, t, s, x,
         time_bucket(INTERVAL '1 hour', t) - i * INTERVAL '1 hour' AS window_start
  FROM ticks, range(0, 5) r(i)
), stats AS (
  SELECT k, window_start,
         count(x) AS n_obs,
         avg(x) AS mean_close,
         stddev_samp(x) AS sd,
         arg_max(x, {'t': t, 's': s}) AS latest_close,
         list_reduce(list(x ORDER BY t, s) FILTER (WHERE x IS NOT NULL),
                     lambda e, v: 0.3::DOUBLE * v + 0.7::DOUBLE * e) AS ewma
  FROM expanded GROUP BY k, window_start
)
SELECT k AS event_type, window_start, window_start + INTERVAL '5 hours' AS window_end,
       latest_close, ewma,
       CASE WHEN sd <> 0 THEN (latest_close - mean_close) / sd END AS z_score,
       abs(CASE WHEN sd <> 0 THEN (latest_close - mean_close) / sd END) > 2 AS is_z_anomaly,
       mean_close + 2 * sd AS upper_band,
       mean_close - 2 * sd AS lower_band,
       CASE WHEN latest_close IS NOT NULL AND sd IS NOT NULL THEN
            sd > 0 AND (latest_close > mean_close + 2 * sd OR latest_close < mean_close - 2 * sd)
       END AS is_band_anomaly,
       n_obs
FROM stats

-- The detector restarted between three equal slices of the arrival times: a
-- bar is left out of the windows the watermark of the earlier runs had closed.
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
), bounds AS (
  SELECT epoch_us(min(arrived_at)) AS lo, epoch_us(max(arrived_at)) - epoch_us(min(arrived_at)) + 1 AS span
  FROM feed
), runs AS (
  SELECT f.*, ((epoch_us(f.arrived_at) - b.lo) * 3 // b.span)::INTEGER AS run FROM feed f, bounds b
), marks AS (
  SELECT run, max(datetime) AS mx FROM runs GROUP BY run
), wm AS (
  SELECT run, max(mx) OVER (ORDER BY run ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
              - INTERVAL 2 MINUTE AS wm_before
  FROM marks
), expanded AS (
  SELECT r.*, time_bucket(INTERVAL '1 minute', r.datetime) - i * INTERVAL '1 minute' AS window_start
  FROM runs r, range(0, 5) x(i)
), kept AS (
  SELECT e.* FROM expanded e JOIN wm USING (run)
  WHERE wm.wm_before IS NULL OR e.window_start + INTERVAL 5 MINUTE > wm.wm_before
), stats AS (
  SELECT symbol, window_start, count(close) AS n_obs, avg(close) AS mean_close,
         stddev_samp(close) AS sd,
         arg_max_null(close, {'t': datetime, 'd': delivery_id}) AS latest_close,
         list_reduce(list(close ORDER BY datetime, delivery_id) FILTER (WHERE close IS NOT NULL),
                     lambda e, v: 0.3::DOUBLE * v + 0.7::DOUBLE * e) AS ewma
  FROM kept GROUP BY symbol, window_start
), det AS (
  SELECT symbol, window_start, window_start + INTERVAL 5 MINUTE AS window_end, latest_close, ewma,
         CASE WHEN sd <> 0 THEN (latest_close - mean_close) / sd END AS z_score,
         abs(CASE WHEN sd <> 0 THEN (latest_close - mean_close) / sd END) > 2 AS is_z_anomaly,
         mean_close + 2 * sd AS upper_band, mean_close - 2 * sd AS lower_band,
         CASE WHEN latest_close IS NOT NULL AND sd IS NOT NULL THEN
              mean_close + 2 * sd > mean_close - 2 * sd
              AND (latest_close > mean_close + 2 * sd OR latest_close < mean_close - 2 * sd)
         END AS is_band_anomaly,
         n_obs, mean_close, sd
  FROM stats
)
SELECT symbol, window_start, window_end, latest_close, ewma, z_score, is_z_anomaly, upper_band, lower_band, is_band_anomaly, n_obs FROM det WHERE window_end <= (SELECT max(datetime) FROM feed) - INTERVAL 2 MINUTE
) t

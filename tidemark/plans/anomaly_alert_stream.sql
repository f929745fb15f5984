-- Closed detector windows with a flag set, with their suggestion.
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
  SELECT f.*, time_bucket(INTERVAL '1 minute', datetime) - i * INTERVAL '1 minute' AS window_start
  FROM feed f, range(0, 5) r(i)
), stats AS (
  SELECT symbol, window_start, count(close) AS n_obs, avg(close) AS mean_close,
         stddev_samp(close) AS sd,
         arg_max_null(close, {'t': datetime, 'd': delivery_id}) AS latest_close,
         list_reduce(list(close ORDER BY datetime, delivery_id) FILTER (WHERE close IS NOT NULL),
                     lambda e, v: 0.3::DOUBLE * v + 0.7::DOUBLE * e) AS ewma
  FROM expanded GROUP BY symbol, window_start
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
), flagged AS (
  SELECT *, CASE WHEN latest_close > ewma THEN 'bullish' WHEN latest_close <= ewma THEN 'bearish' END AS trend,
         CASE WHEN is_band_anomaly AND latest_close > upper_band THEN 'overbought'
              WHEN is_band_anomaly THEN 'undervalued' END AS band_signal,
         CASE WHEN abs(z_score) > 2 THEN 'z=' || printf('%.2f', round(z_score, 2)) END AS z_alert
  FROM det
  WHERE window_end <= (SELECT max(datetime) FROM feed) - INTERVAL 2 MINUTE
    AND (coalesce(is_z_anomaly, false) OR coalesce(is_band_anomaly, false))
)
SELECT symbol, window_start, window_end, latest_close, z_score, upper_band, lower_band, trend,
       band_signal, z_alert, nullif(concat_ws(' | ', trend, band_signal, z_alert), '') AS suggestion
FROM flagged
) t

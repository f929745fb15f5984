-- Flag counts of the detector over a grid of window sizes and thresholds.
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
), sizes AS (
  SELECT * FROM (VALUES (5), (10), (20), (60)) v(size_minutes)
), thresholds AS (
  SELECT * FROM (VALUES (1.5::DOUBLE), (2.0::DOUBLE), (2.5::DOUBLE), (3.0::DOUBLE)) v(threshold)
), expanded AS (
  SELECT l.symbol, l.datetime, l.close, s.size_minutes,
         time_bucket(INTERVAL '1 minute', l.datetime) - i * INTERVAL '1 minute' AS window_start
  FROM latest l, sizes s, range(0, 60) r(i)
  WHERE i < s.size_minutes
), stats AS (
  SELECT size_minutes, symbol, window_start, avg(close) AS mean_close, stddev_samp(close) AS sd,
         arg_max_null(close, datetime) AS latest_close
  FROM expanded GROUP BY ALL
), z AS (
  SELECT *, CASE WHEN sd <> 0 THEN (latest_close - mean_close) / sd END AS z_score FROM stats
)
SELECT size_minutes::INTEGER AS size_minutes, threshold, count(*) AS windows,
       count(*) FILTER (WHERE abs(z_score) > threshold) AS z_flags,
       count(*) FILTER (WHERE latest_close IS NOT NULL AND sd IS NOT NULL
                        AND mean_close + threshold * sd > mean_close - threshold * sd
                        AND (latest_close > mean_close + threshold * sd
                             OR latest_close < mean_close - threshold * sd)) AS band_flags,
       max(abs(z_score)) AS max_abs_z
FROM z, thresholds GROUP BY ALL

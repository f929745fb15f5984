-- Combined detector over one-minute bars built from clean ticks.
-- Times are returned as UTC without a zone, like Spark's timestamps.
SELECT * REPLACE (timezone('UTC', window_start) AS window_start, timezone('UTC', window_end) AS window_end) FROM (
WITH clean AS (
  SELECT DISTINCT ON (tick_id) tick_id, symbol, ts, price, size, venue, received_at
  FROM ticks
  WHERE price IS NOT NULL AND NOT isnan(price) AND price > 0 AND size IS NOT NULL AND size > 0
), tbars AS (
  SELECT symbol, time_bucket(INTERVAL '1 minute', ts) AS bar_start,
         arg_min(price, {'t': ts, 'i': tick_id}) AS open, max(price) AS high,
         min(price) AS low, arg_max(price, {'t': ts, 'i': tick_id}) AS close,
         sum(size) AS volume, count(*) AS trades
  FROM clean GROUP BY ALL
), expanded AS (
  SELECT symbol, bar_start AS t, 0 AS s, close AS x,
         time_bucket(INTERVAL '1 minute', bar_start) - i * INTERVAL '1 minute' AS window_start
  FROM tbars, range(0, 5) r(i)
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

-- Price moves that the other symbols do not share.
-- Times are returned as UTC without a zone, like Spark's timestamps.
SELECT * REPLACE (timezone('UTC', datetime) AS datetime) FROM (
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
), usable AS (
  SELECT symbol, datetime, close FROM latest WHERE close > 0 AND isfinite(close)
), moved AS (
  SELECT a.symbol, a.datetime, 100 * (a.close / b.close - 1) AS move
  FROM usable a JOIN usable b ON a.symbol = b.symbol AND b.datetime = a.datetime - INTERVAL 1 MINUTE
), market AS (
  SELECT a.symbol, a.datetime, a.move, coalesce(median(b.move), 0) AS market_move
  FROM moved a LEFT JOIN moved b ON a.datetime = b.datetime AND a.symbol <> b.symbol GROUP BY ALL
), own AS (
  SELECT *, move - market_move AS own_move FROM market
), past AS (
  SELECT *, count(*) OVER w AS n, avg(own_move) OVER w AS mean, stddev_samp(own_move) OVER w AS sd,
         min(own_move) OVER w AS low, max(own_move) OVER w AS high
  FROM own WINDOW w AS (PARTITION BY symbol ORDER BY datetime ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING)
), scored AS (
  SELECT *, CASE WHEN n >= 20 AND low < high THEN (own_move - mean) / sd END AS z_score FROM past
)
SELECT symbol, datetime, move, market_move, own_move, z_score, abs(z_score) > 2 AS is_anomaly FROM scored
) t

-- Bars of each watched symbol on its N latest days with bars.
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
), watched AS (
  SELECT upper(trim(symbol, ' ' || chr(9))) AS symbol,
         max(coalesce(lookback_days, 5)) AS lookback_days
  FROM watchlist GROUP BY 1
), b AS (
  SELECT l.*, CAST(l.datetime AS DATE) AS trade_date, w.lookback_days
  FROM latest l JOIN watched w USING (symbol)
), d AS (
  SELECT symbol, trade_date, dense_rank() OVER (PARTITION BY symbol ORDER BY trade_date DESC) AS r
  FROM (SELECT DISTINCT symbol, trade_date FROM b)
)
SELECT b.symbol, b.datetime, b.trade_date, b.lookback_days::INTEGER AS lookback_days,
       b.open, b.high, b.low, b.close, b.adj_close, b.volume
FROM b JOIN d USING (symbol, trade_date) WHERE d.r <= b.lookback_days
) t

-- Per instrument and session: delivered minutes and the longest gap.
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
), grid AS (
  SELECT i.symbol, s.session_id, s.trade_date, s.open_at, s.close_at
  FROM instruments i JOIN trading_sessions s USING (exchange)
), minutes AS (
  SELECT symbol, session_id, trade_date,
         ((epoch_us(close_at) - epoch_us(open_at)) // 60000000)::INTEGER AS expected_minutes,
         unnest(generate_series(open_at, close_at - INTERVAL 1 MINUTE, INTERVAL 1 MINUTE)) AS m
  FROM grid
), marked AS (
  SELECT m.*, (l.symbol IS NOT NULL) AS present
  FROM minutes m LEFT JOIN (SELECT DISTINCT symbol, datetime FROM latest) l
    ON l.symbol = m.symbol AND l.datetime = m.m
), runs AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, session_id ORDER BY m)
            - row_number() OVER (PARTITION BY symbol, session_id, present ORDER BY m) AS grp
  FROM marked
), gaps AS (
  SELECT symbol, session_id, grp, count(*) AS len FROM runs WHERE NOT present GROUP BY ALL
)
SELECT symbol, session_id, trade_date, any_value(expected_minutes) AS expected_minutes,
       (count(*) FILTER (WHERE present))::INTEGER AS present_minutes,
       (count(*) FILTER (WHERE NOT present))::INTEGER AS missing_minutes,
       coalesce((SELECT max(len) FROM gaps g WHERE g.symbol = r.symbol AND g.session_id = r.session_id), 0)::INTEGER
         AS longest_gap_minutes
FROM runs r GROUP BY symbol, session_id, trade_date

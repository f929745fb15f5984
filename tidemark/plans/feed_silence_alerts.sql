-- Silences of over five minutes in a session, with the delivery that ended them.
-- Times are returned as UTC without a zone, like Spark's timestamps.
WITH sessions AS (
  SELECT i.symbol, s.session_id, s.open_at, s.close_at FROM instruments i JOIN trading_sessions s USING (exchange)
), starts AS (
  SELECT symbol, session_id, close_at, open_at AS since FROM sessions
  UNION
  SELECT s.symbol, s.session_id, s.close_at, f.arrived_at
  FROM sessions s JOIN bar_feed f ON upper(trim(f.symbol, ' ' || chr(9))) = s.symbol
                                 AND f.arrived_at >= s.open_at AND f.arrived_at < s.close_at
), silences AS (
  SELECT *, lead(since) OVER (PARTITION BY symbol, session_id ORDER BY since) AS resumed FROM starts
)
SELECT symbol, session_id, timezone('UTC', since) AS silent_from, timezone('UTC', since + INTERVAL 5 MINUTE) AS alerted_at,
       timezone('UTC', resumed) AS resumed_at
FROM silences
WHERE coalesce(resumed, close_at) - since > INTERVAL 5 MINUTE
  AND since + INTERVAL 5 MINUTE < (SELECT max(arrived_at) FROM bar_feed)

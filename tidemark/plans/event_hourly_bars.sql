-- Hourly OHLCV bars per event type, events read as ticks ordered by (ts, event_id).
SELECT event_type,
       date_trunc('hour', ts) AS bar_start,
       arg_min(value, {'t': ts, 'i': event_id}) AS open,
       max(value) AS high,
       min(value) AS low,
       arg_max(value, {'t': ts, 'i': event_id}) AS close,
       count(*) AS volume
FROM events
GROUP BY event_type, date_trunc('hour', ts)

-- Trading on the visible suggestions against holding, at the prices of repaired bars.
-- Times are returned as UTC without a zone, like Spark's timestamps.
WITH ticks_once AS (
  SELECT DISTINCT ON (tick_id) tick_id, symbol, ts, price, size, venue, received_at
  FROM ticks
  WHERE price IS NOT NULL AND NOT isnan(price) AND price > 0 AND size IS NOT NULL AND size > 0
), near AS (
  SELECT *, median(price) OVER around AS reference, count(*) OVER around AS n
  FROM ticks_once WINDOW around AS (PARTITION BY symbol ORDER BY ts, tick_id
                               ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING EXCLUDE CURRENT ROW)
), judged AS (
  SELECT *, coalesce(n >= 3 AND (price > 2 * reference OR price < reference / 2), false) AS bad FROM near
), bars AS (
  SELECT symbol, timezone('UTC', time_bucket(INTERVAL '1 minute', ts)) AS bar_start,
         arg_min(price, {'t': ts, 'i': tick_id}) AS open, arg_max(price, {'t': ts, 'i': tick_id}) AS close
  FROM judged WHERE NOT bad GROUP BY ALL
), split AS (
  SELECT path, line_no, line, string_split(line, ',') AS p FROM result_lines
), parsed AS (
  SELECT path, line_no,
         CASE WHEN regexp_matches(path, 'symbol=[^/]*/') THEN regexp_extract(path, 'symbol=([^/]*)/', 1) END AS symbol,
         CASE WHEN regexp_matches(p[1], '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z$') THEN timezone('UTC', p[1]::TIMESTAMPTZ) END AS window_start, CASE WHEN regexp_matches(p[2], '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z$') THEN timezone('UTC', p[2]::TIMESTAMPTZ) END AS window_end,
         CASE WHEN regexp_matches(p[3], '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN p[3]::DOUBLE END AS latest_close, CASE WHEN regexp_matches(p[4], '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN p[4]::DOUBLE END AS ewma, CASE WHEN regexp_matches(p[5], '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN p[5]::DOUBLE END AS z_score, CASE p[6] WHEN 'true' THEN true WHEN 'false' THEN false END AS is_z_anomaly,
         CASE WHEN regexp_matches(p[7], '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN p[7]::DOUBLE END AS upper_band, CASE WHEN regexp_matches(p[8], '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN p[8]::DOUBLE END AS lower_band, CASE p[9] WHEN 'true' THEN true WHEN 'false' THEN false END AS is_band_anomaly,
         coalesce(len(p) = 9
           AND CASE WHEN regexp_matches(p[1], '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z$') THEN timezone('UTC', p[1]::TIMESTAMPTZ) END IS NOT NULL AND CASE WHEN regexp_matches(p[2], '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z$') THEN timezone('UTC', p[2]::TIMESTAMPTZ) END IS NOT NULL
           AND (p[3] = '' OR CASE WHEN regexp_matches(p[3], '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN p[3]::DOUBLE END IS NOT NULL) AND (p[4] = '' OR CASE WHEN regexp_matches(p[4], '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN p[4]::DOUBLE END IS NOT NULL)
           AND (p[5] = '' OR CASE WHEN regexp_matches(p[5], '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN p[5]::DOUBLE END IS NOT NULL) AND (p[6] = '' OR CASE p[6] WHEN 'true' THEN true WHEN 'false' THEN false END IS NOT NULL)
           AND (p[7] = '' OR CASE WHEN regexp_matches(p[7], '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN p[7]::DOUBLE END IS NOT NULL) AND (p[8] = '' OR CASE WHEN regexp_matches(p[8], '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN p[8]::DOUBLE END IS NOT NULL)
           AND (p[9] = '' OR CASE p[9] WHEN 'true' THEN true WHEN 'false' THEN false END IS NOT NULL), false) AS valid
  FROM split
), files AS (
  SELECT path, size_bytes, timezone('UTC', modified_at) AS modified_at FROM result_files
), clean AS (
  SELECT x.path, x.line_no, modified_at, x.symbol, window_start, window_end, latest_close, ewma, z_score, is_z_anomaly, upper_band, lower_band, is_band_anomaly
  FROM parsed x JOIN files USING (path)
  WHERE files.size_bytes > 0
    AND x.path NOT IN (SELECT path FROM parsed WHERE NOT valid)
), told AS (
  SELECT b.symbol, b.bar_start, b.open, b.close,
         max({'e': window_end, 'm': modified_at, 'p': path, 'l': line_no,
              't': CASE WHEN latest_close > ewma THEN 'bullish' WHEN latest_close <= ewma THEN 'bearish' END}).t AS trend
  FROM bars b LEFT JOIN clean c ON c.symbol = b.symbol AND c.modified_at <= b.bar_start
  GROUP BY ALL
), held AS (
  SELECT *, last_value(trend IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY bar_start) AS state,
         coalesce(lead(open) OVER (PARTITION BY symbol ORDER BY bar_start), close) / open AS gain
  FROM told
), counted AS (
  SELECT *, lag(state, 1, 'bearish') OVER (PARTITION BY symbol ORDER BY bar_start) AS before
  FROM held WHERE state IS NOT NULL
)
SELECT symbol, min(bar_start) AS first_bar, count(*) AS bars, count(*) FILTER (state = 'bullish') AS bars_in,
       count(*) FILTER (state = 'bullish' AND before = 'bearish') AS buys,
       100 * (coalesce(product(gain) FILTER (state = 'bullish'), 1) - 1) AS trade_return_pct,
       100 * (product(gain) - 1) AS hold_return_pct
FROM counted GROUP BY symbol

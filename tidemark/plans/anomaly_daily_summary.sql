-- Per symbol and day: windows checked and flagged.
WITH split AS (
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
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, window_end
                               ORDER BY modified_at DESC, path DESC, line_no DESC) AS rn
  FROM clean
), dedup AS (
  SELECT symbol, window_end, window_start, latest_close, ewma, z_score, is_z_anomaly,
         upper_band, lower_band, is_band_anomaly, path AS version_path, line_no AS version_line
  FROM ranked WHERE rn = 1
), signals AS (
  SELECT *,
         CASE WHEN latest_close > ewma THEN 'bullish' WHEN latest_close <= ewma THEN 'bearish' END AS trend,
         CASE WHEN is_band_anomaly AND latest_close > upper_band THEN 'overbought'
              WHEN is_band_anomaly THEN 'undervalued' END AS band_signal,
         CASE WHEN abs(z_score) > 2 THEN 'z=' || printf('%.2f', round(z_score, 2)) END AS z_alert
  FROM dedup
), suggested AS (
  SELECT *, nullif(concat_ws(' | ', trend, band_signal, z_alert), '') AS suggestion FROM signals
)
SELECT symbol, CAST(window_end AS DATE) AS trade_date, count(*) AS windows,
       count(*) FILTER (WHERE is_z_anomaly) AS z_anomalies,
       count(*) FILTER (WHERE is_band_anomaly) AS band_anomalies,
       count(*) FILTER (WHERE (coalesce(is_z_anomaly, false) OR coalesce(is_band_anomaly, false))) AS any_anomalies,
       max(abs(z_score)) AS max_abs_z
FROM dedup GROUP BY ALL

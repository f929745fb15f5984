-- Typed bars of every provider history file, bound by header name.
WITH l AS (
  SELECT file_name, line_no, regexp_replace(line, '^[\s\r]+|[\s\r]+$', '', 'g') AS text FROM raw_history
), b AS (
  SELECT * FROM l WHERE text <> ''
), h AS (
  SELECT file_name, arg_min(text, line_no) AS header, min(line_no) AS header_no FROM b GROUP BY 1
), x AS (
  SELECT b.file_name, b.line_no, string_split(b.text, ',') AS f,
         list_transform(string_split(lower(h.header), ','), lambda s: trim(s)) AS names, h.header_no
  FROM b JOIN h USING (file_name)
), d AS (
  SELECT file_name, line_no, timezone('UTC', strptime(f[1], '%Y-%m-%d %H:%M:%S%z')) AS ts,
         CASE WHEN list_position(names, 'open') > 1 THEN (CASE WHEN lower(f[list_position(names, 'open')]) IN ('nan', '') THEN NULL ELSE TRY_CAST(f[list_position(names, 'open')] AS DOUBLE) END) END AS open, CASE WHEN list_position(names, 'high') > 1 THEN (CASE WHEN lower(f[list_position(names, 'high')]) IN ('nan', '') THEN NULL ELSE TRY_CAST(f[list_position(names, 'high')] AS DOUBLE) END) END AS high, CASE WHEN list_position(names, 'low') > 1 THEN (CASE WHEN lower(f[list_position(names, 'low')]) IN ('nan', '') THEN NULL ELSE TRY_CAST(f[list_position(names, 'low')] AS DOUBLE) END) END AS low, CASE WHEN list_position(names, 'close') > 1 THEN (CASE WHEN lower(f[list_position(names, 'close')]) IN ('nan', '') THEN NULL ELSE TRY_CAST(f[list_position(names, 'close')] AS DOUBLE) END) END AS close,
         CASE WHEN list_position(names, 'adj close') > 1 THEN (CASE WHEN lower(f[list_position(names, 'adj close')]) IN ('nan', '') THEN NULL ELSE TRY_CAST(f[list_position(names, 'adj close')] AS DOUBLE) END) END AS adj_close, CASE WHEN list_position(names, 'volume') > 1 THEN (CASE WHEN lower(f[list_position(names, 'volume')]) IN ('nan', '') THEN NULL ELSE TRY_CAST(f[list_position(names, 'volume')] AS DOUBLE) END) END AS volume
  FROM x WHERE line_no <> header_no AND len(f) = len(names) AND regexp_matches(f[1], '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}$')
), ingested AS (
  SELECT file_name, upper(split_part(file_name, '_', 1)) AS symbol, ts, open, high, low, close,
         coalesce(adj_close, close) AS adj_close, volume
  FROM d QUALIFY row_number() OVER (PARTITION BY file_name, ts ORDER BY line_no DESC) = 1
)
SELECT * FROM ingested

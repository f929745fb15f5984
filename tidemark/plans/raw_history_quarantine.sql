-- History lines that are neither header, preamble nor a bar.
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
)
SELECT x.file_name, x.line_no, b.text AS line
FROM x JOIN b USING (file_name, line_no)
WHERE x.line_no <> x.header_no
  AND NOT (starts_with(x.names[1], 'price') AND regexp_matches(b.text, '^(Ticker,.*|Datetime,*)$'))
  AND NOT (len(x.f) = len(x.names) AND coalesce(regexp_matches(x.f[1], '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}$'), false))

-- cleanse_audit: reference statement in DuckDB SQL over views named after the input tables.
WITH heads AS (
  SELECT file_name AS h_file, value AS header FROM plan_lines WHERE line_no = 1
), split AS (
  SELECT p.file_name, p.line_no, p.feed, p.value, h.header, string_split(p.value, ',') AS f
  FROM plan_lines p LEFT JOIN heads h ON p.file_name = h.h_file
), classified AS (
  SELECT file_name, line_no, feed, value, f,
         CASE WHEN value = header THEN 'header'
              WHEN regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = '' THEN 'blank'
              WHEN len(f) <> 10 THEN 'bad_arity'
              WHEN (CASE WHEN regexp_full_match(regexp_replace(f[8], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN try_cast(regexp_replace(f[8], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL THEN 'bad_int'
              WHEN regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = '' AND regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = '' THEN 'blank_key'
              ELSE 'ok' END AS status
  FROM split
)
SELECT feed, CAST(count(*) AS BIGINT) AS lines_in,
       CAST(count(*) FILTER (WHERE status = 'ok') AS BIGINT) AS kept,
       CAST(count(*) FILTER (WHERE status <> 'ok') AS BIGINT) AS removed,
       CAST(count(*) FILTER (WHERE status = 'header') AS BIGINT) AS header,
       CAST(count(*) FILTER (WHERE status = 'blank') AS BIGINT) AS blank,
       CAST(count(*) FILTER (WHERE status = 'bad_arity') AS BIGINT) AS bad_arity,
       CAST(count(*) FILTER (WHERE status = 'bad_int') AS BIGINT) AS bad_int,
       CAST(count(*) FILTER (WHERE status = 'blank_key') AS BIGINT) AS blank_key
FROM classified GROUP BY feed

-- cleanse_and_merge: reference statement in DuckDB SQL over views named after the input tables.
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
), merged AS (
  SELECT f[1] AS IssuerId,
         f[2] AS IssuerId2,
         f[3] AS BusinessDate,
         f[4] AS StateCode,
         f[5] AS SourceName,
         f[6] AS NetworkName,
         f[7] AS NetworkURL,
         (CASE WHEN regexp_full_match(regexp_replace(f[8], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN try_cast(regexp_replace(f[8], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) AS custnum,
         f[9] AS MarketCoverage,
         f[10] AS DentalOnlyPlan,
         feed
  FROM classified WHERE status = 'ok'
), dedup AS (
  SELECT DISTINCT IssuerId, IssuerId2, BusinessDate, StateCode, SourceName, NetworkName, NetworkURL, custnum, MarketCoverage, DentalOnlyPlan FROM merged
)
SELECT CASE WHEN regexp_full_match(regexp_replace(IssuerId, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN try_cast(regexp_replace(IssuerId, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END AS IssuerId,
       CASE WHEN regexp_full_match(regexp_replace(IssuerId2, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN try_cast(regexp_replace(IssuerId2, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END AS IssuerId2,
       CASE WHEN regexp_full_match(BusinessDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(BusinessDate AS DATE) END AS BusinessDate,
       nullif(StateCode, '') AS StateCode,
       nullif(SourceName, '') AS SourceName,
       nullif(NetworkName, '') AS NetworkName,
       nullif(NetworkURL, '') AS NetworkURL,
       CAST(custnum AS VARCHAR) AS custnum,
       nullif(MarketCoverage, '') AS MarketCoverage,
       nullif(DentalOnlyPlan, '') AS DentalOnlyPlan
FROM dedup

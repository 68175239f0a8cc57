-- bind_plan_records: reference statement in DuckDB SQL over views named after the input tables.
WITH heads AS (
  SELECT file_name AS h_file, value AS header FROM plan_lines WHERE line_no = 1
), header_free AS (
  SELECT p.file_name, p.line_no, p.feed, p.value
  FROM plan_lines p LEFT JOIN heads h ON p.file_name = h.h_file
  WHERE p.value IS DISTINCT FROM h.header
), ten AS (
  SELECT * FROM header_free
  WHERE regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> '' AND len(string_split(value, ',')) = 10
), bound AS (
  SELECT string_split(value, ',')[1] AS IssuerId,
         string_split(value, ',')[2] AS IssuerId2,
         string_split(value, ',')[3] AS BusinessDate,
         string_split(value, ',')[4] AS StateCode,
         string_split(value, ',')[5] AS SourceName,
         string_split(value, ',')[6] AS NetworkName,
         string_split(value, ',')[7] AS NetworkURL,
         (CASE WHEN regexp_full_match(regexp_replace(string_split(value, ',')[8], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN try_cast(regexp_replace(string_split(value, ',')[8], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) AS custnum,
         string_split(value, ',')[9] AS MarketCoverage,
         string_split(value, ',')[10] AS DentalOnlyPlan,
         file_name, line_no, feed
  FROM ten
)
SELECT * FROM bound WHERE custnum IS NOT NULL

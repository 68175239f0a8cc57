-- issues_by_state: reference statement in DuckDB SQL over views named after the input tables.
WITH rec AS (
  SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) * FROM chat_records
), fields AS (
  SELECT topic, kafka_partition, kafka_offset, ts, value,
         string_split(regexp_replace(value, '~+$', ''), '~') AS p
  FROM rec
), parsed AS (
  SELECT topic, kafka_partition, kafka_offset, ts, value, p,
         CASE WHEN regexp_full_match(regexp_replace(p[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN try_cast(regexp_replace(p[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END AS id, p[2] AS chat, p[3] AS type
  FROM fields
), accepted AS (
  SELECT * FROM parsed WHERE value IS NOT NULL AND len(p) = 3 AND id IS NOT NULL
), turns AS (
  SELECT topic, kafka_partition, kafka_offset, ts, id, chat FROM accepted WHERE type = 'c'
), tokens AS (
  SELECT id, ts, unnest(string_split_regex(chat, '[ \t\n\r\f\x0B]')) AS text FROM turns
), kept AS (
  SELECT id, ts, text FROM tokens t
  WHERE NOT EXISTS (SELECT 1 FROM stopword_lines s WHERE s.value = t.text)
), typed AS (
  SELECT file_name, row_no, feed,
         CASE WHEN regexp_full_match(regexp_replace(issuerid, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN try_cast(regexp_replace(issuerid, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END AS IssuerId,
         CASE WHEN regexp_full_match(regexp_replace(issuerid2, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN try_cast(regexp_replace(issuerid2, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END AS IssuerId2,
         CASE WHEN regexp_full_match(businessdate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(businessdate AS DATE) END AS BusinessDate,
         statecode AS StateCode, sourcename AS SourceName, networkname AS NetworkName,
         networkurl AS NetworkURL, custnum, marketcoverage AS MarketCoverage,
         dentalonlyplan AS DentalOnlyPlan
  FROM plan_rows
), prepared AS (
  SELECT file_name, row_no, IssuerId, IssuerId2, BusinessDate, StateCode AS stcd, SourceName AS srcnm,
         NetworkName, NetworkURL, custnum, MarketCoverage,
         CAST(IssuerId AS VARCHAR) || CAST(IssuerId2 AS VARCHAR) AS issueridcomposite,
         DATE '2026-06-08' AS sysdt, TIMESTAMP '2026-06-08 12:00:00' AS systs
  FROM typed
), roster AS (
  SELECT DISTINCT value, string_split(value, ',') AS f FROM roster_lines
), states AS (
  SELECT nullif(f[1], '') AS Code, nullif(f[2], '') AS State FROM roster WHERE len(f) = 2
), customers AS (
  SELECT nullif(f[1], '') AS Id, nullif(f[2], '') AS Firstname, nullif(f[3], '') AS Lastname,
         nullif(f[4], '') AS Age, nullif(f[5], '') AS Profession
  FROM roster WHERE len(f) = 5
)
, homes AS (
  SELECT DISTINCT p.custnum, s.State AS state
  FROM prepared p JOIN states s ON p.stcd = s.Code WHERE s.State IS NOT NULL
), located AS (
  SELECT h.state, k.id, k.text FROM kept k JOIN homes h ON h.custnum = CAST(k.id AS VARCHAR)
), chatting AS (
  SELECT state, count(DISTINCT id) AS n FROM located GROUP BY state
)
SELECT state, text AS chatkeywords, count(DISTINCT id) AS customers, count(*) AS occurance,
       count(DISTINCT id) / any_value(n) AS share
FROM located JOIN chatting USING (state) GROUP BY state, text

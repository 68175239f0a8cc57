-- plan_in_force: reference statement in DuckDB SQL over views named after the input tables.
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
), typed AS (
  SELECT file_name, row_no, feed,
         CASE WHEN regexp_full_match(regexp_replace(issuerid, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN try_cast(regexp_replace(issuerid, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END AS IssuerId,
         CASE WHEN regexp_full_match(regexp_replace(issuerid2, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN try_cast(regexp_replace(issuerid2, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END AS IssuerId2,
         CASE WHEN regexp_full_match(businessdate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(businessdate AS DATE) END AS BusinessDate,
         statecode AS StateCode, sourcename AS SourceName, networkname AS NetworkName,
         networkurl AS NetworkURL, custnum, marketcoverage AS MarketCoverage,
         dentalonlyplan AS DentalOnlyPlan
  FROM plan_rows
), dated AS (
  SELECT topic, kafka_partition, kafka_offset, id, CAST(ts AT TIME ZONE 'UTC' AS DATE) - 2437 AS chat_date FROM turns
), held AS (
  SELECT d.topic, d.kafka_partition, d.kafka_offset, p.*,
         row_number() OVER (PARTITION BY d.topic, d.kafka_partition, d.kafka_offset
                            ORDER BY p.BusinessDate DESC, p.file_name DESC, p.row_no DESC) AS place
  FROM dated d JOIN typed p ON p.custnum = CAST(d.id AS VARCHAR) AND p.BusinessDate <= d.chat_date
)
SELECT d.topic, d.kafka_partition, d.kafka_offset, d.id, d.chat_date,
       h.BusinessDate, h.IssuerId, h.NetworkName, h.file_name, h.row_no
FROM dated d LEFT JOIN held h
  ON h.topic = d.topic AND h.kafka_partition = d.kafka_partition AND h.kafka_offset = d.kafka_offset AND h.place = 1

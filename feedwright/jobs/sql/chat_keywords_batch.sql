-- chat_keywords_batch: reference statement in DuckDB SQL over views named after the input tables.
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
), counts AS (
  SELECT text AS chatkeywords, CAST(count(*) AS BIGINT) AS occurance FROM kept GROUP BY text
)
SELECT * FROM counts

-- standard_replies: reference statement in DuckDB SQL over views named after the input tables.
WITH rec AS (
  SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) * FROM chat_records
), fields AS (
  SELECT topic, kafka_partition, kafka_offset, chat_key, ts, value,
         string_split(regexp_replace(value, '~+$', ''), '~') AS p
  FROM rec
), parsed AS (
  SELECT topic, kafka_partition, kafka_offset, chat_key, ts, value, p,
         CASE WHEN regexp_full_match(regexp_replace(p[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN try_cast(regexp_replace(p[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END AS id, p[2] AS chat, p[3] AS type
  FROM fields
), accepted AS (
  SELECT * FROM parsed WHERE value IS NOT NULL AND len(p) = 3 AND id IS NOT NULL
), messages AS (
  SELECT topic, kafka_partition, kafka_offset, chat_key, ts, type, chat,
         coalesce(ts - lag(ts) OVER (PARTITION BY chat_key ORDER BY ts) >= INTERVAL 30 MINUTE, true) AS fresh
  FROM accepted WHERE type IN ('c', 'a') AND chat_key IS NOT NULL
), numbered AS (
  SELECT *, sum(fresh::INT) OVER (PARTITION BY chat_key ORDER BY ts ROWS UNBOUNDED PRECEDING) AS talk FROM messages
), answered AS (
  SELECT chat, (SELECT a.chat FROM numbered a
                WHERE a.chat_key = c.chat_key AND a.talk = c.talk AND a.type = 'a' AND a.ts >= c.ts
                ORDER BY a.ts, a.topic, a.kafka_partition, a.kafka_offset LIMIT 1) AS reply
  FROM numbered c WHERE type = 'c'
), words AS (
  SELECT reply, unnest(list_distinct(string_split_regex(chat, '[ \t\n\r\f\x0B]'))) AS text FROM answered WHERE reply IS NOT NULL
), counted AS (
  SELECT text AS chatkeywords, reply, count(*) AS messages FROM words
  WHERE text NOT IN (SELECT value FROM stopword_lines WHERE value IS NOT NULL) GROUP BY ALL
)
SELECT chatkeywords, CAST(row_number() OVER (PARTITION BY chatkeywords ORDER BY messages DESC, reply) AS INTEGER) AS seqno,
       reply, messages, messages / sum(messages) OVER (PARTITION BY chatkeywords) AS share
FROM counted

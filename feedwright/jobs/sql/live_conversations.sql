-- live_conversations: reference statement in DuckDB SQL over views named after the input tables.
WITH rec AS (
  SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) * FROM chat_records
), fields AS (
  SELECT chat_key, ts, value,
         string_split(regexp_replace(value, '~+$', ''), '~') AS p
  FROM rec
), parsed AS (
  SELECT chat_key, ts, value, p,
         CASE WHEN regexp_full_match(regexp_replace(p[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN try_cast(regexp_replace(p[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END AS id, p[2] AS chat, p[3] AS type
  FROM fields
), accepted AS (
  SELECT * FROM parsed WHERE value IS NOT NULL AND len(p) = 3 AND id IS NOT NULL
), messages AS (
  SELECT chat_key, ts, type,
         coalesce(ts - lag(ts) OVER (PARTITION BY chat_key ORDER BY ts) >= INTERVAL 30 MINUTE, true) AS fresh
  FROM accepted WHERE type IN ('c', 'a') AND chat_key IS NOT NULL
), numbered AS (
  SELECT *, sum(fresh::INT) OVER (PARTITION BY chat_key ORDER BY ts ROWS UNBOUNDED PRECEDING) AS talk FROM messages
), asked AS (
  SELECT *, min(ts) FILTER (type = 'c') OVER (PARTITION BY chat_key, talk) AS question FROM numbered
)
SELECT chat_key, min(ts) AS started_at, max(ts) AS ended_at,
       count(*) FILTER (type = 'c') AS customer_turns, count(*) FILTER (type = 'a') AS agent_turns,
       (epoch_us(min(ts) FILTER (type = 'a' AND ts >= question)) - epoch_us(min(question))) / 1e6 AS wait_seconds,
       (SELECT max(ts) FROM messages) >= max(ts) + INTERVAL 30 MINUTE AS closed
FROM asked GROUP BY chat_key, talk

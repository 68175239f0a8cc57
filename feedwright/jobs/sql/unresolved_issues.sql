-- unresolved_issues: reference statement in DuckDB SQL over views named after the input tables.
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
  SELECT chat_key, ts, type, chat,
         coalesce(ts - lag(ts) OVER (PARTITION BY chat_key ORDER BY ts) >= INTERVAL 30 MINUTE, true) AS fresh
  FROM accepted WHERE type IN ('c', 'a') AND chat_key IS NOT NULL
), numbered AS (
  SELECT *, sum(fresh::INT) OVER (PARTITION BY chat_key ORDER BY ts ROWS UNBOUNDED PRECEDING) AS talk FROM messages
), asked AS (
  SELECT *, min(ts) FILTER (type = 'c') OVER (PARTITION BY chat_key, talk) AS question FROM numbered
), said AS (
  SELECT chat_key, talk, unnest(string_split_regex(chat, '[ \t\n\r\f\x0B]')) AS text FROM numbered WHERE type = 'c'
), talks AS (
  SELECT chat_key, talk, min(ts) AS started_at, max(ts) AS ended_at FROM numbered GROUP BY ALL
), raised AS (
  SELECT DISTINCT chat_key, text, started_at, ended_at FROM said JOIN talks USING (chat_key, talk)
  WHERE text NOT IN (SELECT value FROM stopword_lines WHERE value IS NOT NULL)
), marked AS (
  SELECT *, coalesce(lead(started_at) OVER (PARTITION BY chat_key, text ORDER BY started_at) <= ended_at + INTERVAL 72 HOUR, false) AS back
  FROM raised
)
SELECT text AS chatkeywords, count(*) AS conversations, count(*) FILTER (back) AS returns,
       count(*) FILTER (back) / count(*) AS share
FROM marked GROUP BY text

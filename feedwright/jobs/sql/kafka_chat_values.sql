-- kafka_chat_values: reference statement in DuckDB SQL over views named after the input tables.
SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) topic, kafka_partition, kafka_offset,
       ts AT TIME ZONE 'UTC' AS ts, value
FROM chat_records WHERE value IS NOT NULL

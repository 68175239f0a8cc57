-- nonblank_lines: reference statement in DuckDB SQL over views named after the input tables.
SELECT file_name, line_no, feed, value FROM plan_lines
WHERE regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> ''

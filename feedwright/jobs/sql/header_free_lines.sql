-- header_free_lines: reference statement in DuckDB SQL over views named after the input tables.
WITH heads AS (
  SELECT file_name AS h_file, value AS header FROM plan_lines WHERE line_no = 1
), header_free AS (
  SELECT p.file_name, p.line_no, p.feed, p.value
  FROM plan_lines p LEFT JOIN heads h ON p.file_name = h.h_file
  WHERE p.value IS DISTINCT FROM h.header
)
SELECT file_name, line_no, feed, value FROM header_free

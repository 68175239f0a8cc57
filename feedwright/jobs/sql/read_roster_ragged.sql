-- read_roster_ragged: reference statement in DuckDB SQL over views named after the input tables.
WITH ragged AS (
  SELECT file_name, line_no, nullif(string_split(value, ',')[1], '') AS _c0, nullif(string_split(value, ',')[2], '') AS _c1, nullif(string_split(value, ',')[3], '') AS _c2, nullif(string_split(value, ',')[4], '') AS _c3, nullif(string_split(value, ',')[5], '') AS _c4
  FROM roster_lines
)
SELECT * FROM ragged

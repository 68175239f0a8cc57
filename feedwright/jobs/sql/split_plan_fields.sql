-- split_plan_fields: reference statement in DuckDB SQL over views named after the input tables.
SELECT file_name, line_no, feed, string_split(value, ',') AS fields,
       CAST(len(string_split(value, ',')) AS INTEGER) AS n_fields
FROM plan_lines

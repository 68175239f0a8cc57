-- sql_clean_network_name: reference statement in DuckDB SQL over views named after the input tables.
SELECT file_name, row_no,
       regexp_replace(networkname, '[^a-zA-Z0-9]', ' ', 'g') AS cleannetworkname
FROM plan_rows

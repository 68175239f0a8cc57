-- scrub_network_letters: reference statement in DuckDB SQL over views named after the input tables.
SELECT file_name, row_no, networkname AS network_name,
       trim(regexp_replace(regexp_replace(networkname, '[^A-Za-z ]', '', 'g'), ' +', ' ', 'g')) AS letters_only
FROM plan_rows

-- stopword_list: reference statement in DuckDB SQL over views named after the input tables.
SELECT value AS stopword FROM stopword_lines

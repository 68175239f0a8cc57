-- roster_customers_by_arity: reference statement in DuckDB SQL over views named after the input tables.
WITH roster AS (
  SELECT DISTINCT value, string_split(value, ',') AS f FROM roster_lines
), states AS (
  SELECT nullif(f[1], '') AS Code, nullif(f[2], '') AS State FROM roster WHERE len(f) = 2
), customers AS (
  SELECT nullif(f[1], '') AS Id, nullif(f[2], '') AS Firstname, nullif(f[3], '') AS Lastname,
         nullif(f[4], '') AS Age, nullif(f[5], '') AS Profession
  FROM roster WHERE len(f) = 5
)
SELECT * FROM customers

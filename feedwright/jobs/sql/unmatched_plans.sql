-- unmatched_plans: reference statement in DuckDB SQL over views named after the input tables.
WITH typed AS (
  SELECT file_name, row_no, feed,
         CASE WHEN regexp_full_match(regexp_replace(issuerid, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN try_cast(regexp_replace(issuerid, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END AS IssuerId,
         CASE WHEN regexp_full_match(regexp_replace(issuerid2, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN try_cast(regexp_replace(issuerid2, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END AS IssuerId2,
         CASE WHEN regexp_full_match(businessdate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(businessdate AS DATE) END AS BusinessDate,
         statecode AS StateCode, sourcename AS SourceName, networkname AS NetworkName,
         networkurl AS NetworkURL, custnum, marketcoverage AS MarketCoverage,
         dentalonlyplan AS DentalOnlyPlan
  FROM plan_rows
), prepared AS (
  SELECT file_name, row_no, IssuerId, IssuerId2, BusinessDate, StateCode AS stcd, SourceName AS srcnm,
         NetworkName, NetworkURL, custnum, MarketCoverage,
         CAST(IssuerId AS VARCHAR) || CAST(IssuerId2 AS VARCHAR) AS issueridcomposite,
         DATE '2026-06-08' AS sysdt, TIMESTAMP '2026-06-08 12:00:00' AS systs
  FROM typed
), roster AS (
  SELECT DISTINCT value, string_split(value, ',') AS f FROM roster_lines
), states AS (
  SELECT nullif(f[1], '') AS Code, nullif(f[2], '') AS State FROM roster WHERE len(f) = 2
), customers AS (
  SELECT nullif(f[1], '') AS Id, nullif(f[2], '') AS Firstname, nullif(f[3], '') AS Lastname,
         nullif(f[4], '') AS Age, nullif(f[5], '') AS Profession
  FROM roster WHERE len(f) = 5
)
SELECT file_name, row_no, stcd, custnum,
       CASE WHEN NOT has_state AND NOT has_customer THEN 'both'
            WHEN NOT has_state THEN 'state' ELSE 'customer' END AS missing
FROM (
  SELECT p.*,
         EXISTS (SELECT 1 FROM states s WHERE s.Code = p.stcd AND s.State IS NOT NULL) AS has_state,
         EXISTS (SELECT 1 FROM customers c WHERE c.Id = p.custnum) AS has_customer
  FROM prepared p
) x
WHERE NOT has_state OR NOT has_customer

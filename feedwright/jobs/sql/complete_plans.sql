-- complete_plans: reference statement in DuckDB SQL over views named after the input tables.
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
), curated AS (
  SELECT IssuerId, IssuerId2, BusinessDate, stcd, srcnm, NetworkName, NetworkURL, custnum, MarketCoverage, issueridcomposite, sysdt, systs,
         regexp_replace(NetworkName, '[^a-zA-Z0-9]', ' ', 'g') AS NetworkNameTrimmed
  FROM prepared
  WHERE IssuerId IS NOT NULL AND IssuerId2 IS NOT NULL AND BusinessDate IS NOT NULL
    AND stcd IS NOT NULL AND srcnm IS NOT NULL AND NetworkName IS NOT NULL
    AND NetworkURL IS NOT NULL AND custnum IS NOT NULL AND MarketCoverage IS NOT NULL
    AND issueridcomposite IS NOT NULL
)
SELECT IssuerId, IssuerId2, BusinessDate, stcd, srcnm, NetworkName, NetworkURL, custnum, MarketCoverage, issueridcomposite, sysdt, systs FROM curated

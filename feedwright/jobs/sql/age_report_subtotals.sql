-- age_report_subtotals: reference statement in DuckDB SQL over views named after the input tables.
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
), enriched AS (
  SELECT p.IssuerId, p.IssuerId2, p.BusinessDate, p.stcd, p.srcnm, p.NetworkName, p.NetworkURL,
         p.custnum, p.MarketCoverage, p.issueridcomposite, p.sysdt, p.systs,
         regexp_replace(p.NetworkName, '[^a-zA-Z0-9]', ' ', 'g') AS cleannetworkname,
         DATE '2026-06-08' AS curdt, TIMESTAMP '2026-06-08 12:00:00' AS curts,
         CAST(year(p.BusinessDate) AS INTEGER) AS yr, CAST(month(p.BusinessDate) AS INTEGER) AS mth,
         CASE WHEN starts_with(p.NetworkURL, 'https://') AND NOT regexp_matches(p.NetworkURL, '[ \t\n\r\f\x0B]') THEN 'https'
              WHEN starts_with(p.NetworkURL, 'http://') AND NOT regexp_matches(p.NetworkURL, '[ \t\n\r\f\x0B]') THEN 'http'
              ELSE 'noprotocol' END AS protocol,
         s.State AS state, c.Age AS age, c.Profession AS profession
  FROM prepared p
  JOIN states s ON p.stcd = s.Code AND s.State IS NOT NULL
  JOIN customers c ON p.custnum = c.Id
), ages AS (
  SELECT *, CASE WHEN regexp_full_match(trim(age), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                 THEN try_cast(trim(age) AS DOUBLE) END AS years
  FROM enriched
)
SELECT concat_ws(',', CASE WHEN grouping(state) = 0 THEN 'state' END,
                      CASE WHEN grouping(protocol) = 0 THEN 'protocol' END,
                      CASE WHEN grouping(profession) = 0 THEN 'profession' END) AS grouped_by,
       state, protocol, profession, avg(years) AS avg_age, count(*) AS count_state
FROM ages GROUP BY CUBE (state, protocol, profession) HAVING count(*) > 0

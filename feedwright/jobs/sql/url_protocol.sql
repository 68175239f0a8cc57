-- url_protocol: reference statement in DuckDB SQL over views named after the input tables.
SELECT file_name, row_no, networkurl AS network_url,
       CASE WHEN starts_with(networkurl, 'https://') AND NOT regexp_matches(networkurl, '[ \t\n\r\f\x0B]') THEN 'https'
              WHEN starts_with(networkurl, 'http://') AND NOT regexp_matches(networkurl, '[ \t\n\r\f\x0B]') THEN 'http'
              ELSE 'noprotocol' END AS protocol
FROM plan_rows

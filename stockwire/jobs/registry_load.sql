-- Each registry line with its outcome and, if it is valid, its fields.
WITH split AS (
    SELECT line_no, string_split(line, ',') AS field FROM tenant_registry
), valid AS (
    SELECT line_no, TRY_CAST(field[1] AS INTEGER) AS customerid, field[2] AS tenant,
           CASE WHEN field[3] IN ('db1', 'db2') THEN field[3] ELSE 'cloud' END AS cluster,
           field[4] AS customerurl
    FROM split
    WHERE regexp_full_match(field[1], '[+-]?[0-9]+') AND TRY_CAST(field[1] AS INTEGER) IS NOT NULL
      AND field[2] <> '' AND field[4] <> ''
)
SELECT line_no,
       CASE WHEN tenant IS NULL THEN 'malformed'
            WHEN line_no IN (SELECT min(line_no) FROM valid GROUP BY tenant) THEN 'listed'
            ELSE 'repeated' END AS outcome,
       customerid, tenant, cluster, customerurl
FROM tenant_registry LEFT JOIN valid USING (line_no)

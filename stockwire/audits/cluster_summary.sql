-- Each cluster's tenants and waiting movements.
-- uses: tenant_settings
SELECT cluster, count(DISTINCT t.tenant) AS tenants,
       count(DISTINCT t.tenant) FILTER (third_party) AS third_party_tenants,
       count(*) FILTER (NOT third_party AND status = 1 AND yb_complete_flag IS NOT TRUE)
           AS open_movements
FROM (VALUES ('db1'), ('db2'), ('cloud')) clusters (cluster)
LEFT JOIN tenant_settings t USING (cluster)
LEFT JOIN movements m ON m.tenant = t.tenant
GROUP BY cluster

-- Each listed tenant with the settings of its first config row.
-- uses: registry_load
SELECT tenant, customerid, cluster, customerurl, coalesce(third_party = 1, false) AS third_party,
       coalesce(nullif(software_name, ''), 'HOUSE_ERP') AS software_name
FROM registry_load
LEFT JOIN (SELECT DISTINCT ON (tenant) * FROM tenant_config ORDER BY id) USING (tenant)
WHERE outcome = 'listed'

-- All enrollments once the third-party tenants' stores are enrolled anew.
-- uses: third_party_stores, tenant_settings
SELECT tenant, id AS store_id, 'PROG_A' AS yb_type_code, true AS rebuilt FROM third_party_stores
UNION ALL
SELECT tenant, id, unnest(enrollments), false
FROM stores
WHERE tenant NOT IN (SELECT tenant FROM tenant_settings WHERE third_party)

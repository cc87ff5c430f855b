-- The third-party tenants' stores with a shop code, and whether their tenant has several.
-- uses: tenant_settings
SELECT tenant, id, has_dept, count(*) OVER (PARTITION BY tenant) > 1 AS in_chain
FROM stores JOIN tenant_settings USING (tenant)
WHERE third_party AND shop_code <> ''

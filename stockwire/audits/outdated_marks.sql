-- The native tenants' reported movements that fail a test other than being open.
-- uses: tenant_settings, programme_codes
SELECT m.tenant, m.id AS movement_id, create_dept_id AS store_id, m.goods_id, busi_date,
       CASE WHEN status IS DISTINCT FROM 1 THEN 'not_posted'
            WHEN c.goods_code IS NULL THEN 'not_insured'
            WHEN g.is_hidden THEN 'not_visible'
            WHEN s.id IS NULL THEN 'not_enrolled' END AS reason
FROM movements m
JOIN tenant_settings USING (tenant)
LEFT JOIN programme_codes c USING (tenant, goods_id)
LEFT JOIN goods g ON g.tenant = m.tenant AND g.id = m.goods_id
LEFT JOIN (
    SELECT DISTINCT tenant, id FROM (SELECT *, unnest(enrollments) AS programme FROM stores)
    WHERE shop_code <> '' AND programme LIKE 'PROG_A%'
) s ON s.tenant = m.tenant AND s.id = m.create_dept_id
WHERE yb_complete_flag AND NOT third_party AND reason IS NOT NULL

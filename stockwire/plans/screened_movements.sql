-- Every movement with the first eligibility test that it fails, if any.
-- uses: tenant_settings, programme_codes
SELECT m.*, CASE
    WHEN t.tenant IS NULL THEN 'unlisted'
    WHEN t.third_party THEN 'third_party'
    WHEN m.status IS DISTINCT FROM 1 THEN 'not_posted'
    WHEN m.yb_complete_flag AND m.source_entity IS DISTINCT FROM 'InitStqtyLst' THEN 'not_open'
    WHEN NOT EXISTS (
        SELECT 1 FROM programme_codes c WHERE c.tenant = m.tenant AND c.goods_id = m.goods_id
    ) THEN 'not_insured'
    WHEN EXISTS (
        SELECT 1 FROM goods g WHERE g.tenant = m.tenant AND g.id = m.goods_id AND g.is_hidden
    ) THEN 'not_visible'
    WHEN NOT EXISTS (
        SELECT 1 FROM (SELECT *, unnest(enrollments) AS programme FROM stores) s
        WHERE s.tenant = m.tenant AND s.id = m.create_dept_id
          AND s.shop_code <> '' AND s.programme LIKE 'PROG_A%'
    ) THEN 'not_enrolled'
END AS failure
FROM movements m LEFT JOIN tenant_settings t ON t.tenant = m.tenant

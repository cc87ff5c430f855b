-- Every movement's flag before and after one upload.
-- uses: report_entries, tenant_settings
SELECT tenant, id AS movement_id, yb_complete_flag AS flag_before, CASE
    WHEN EXISTS (SELECT 1 FROM report_entries r WHERE r.tenant = m.tenant AND r.movement_id = m.id)
        THEN true
    WHEN source_entity = 'InitStqtyLst' AND tenant IN (SELECT tenant FROM tenant_settings)
        THEN false
    ELSE yb_complete_flag
END AS flag_after
FROM movements m

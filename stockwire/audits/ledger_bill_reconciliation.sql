-- The native tenants' bill lines on which ledger and bills disagree.
-- uses: movement_quantities, tenant_settings
WITH posted AS (
    SELECT tenant, source_id AS id,
           CASE come_from WHEN 'ResaDoc' THEN 'sale' WHEN 'SuPur' THEN 'purchase'
                WHEN 'SuBack' THEN 'purchase' WHEN 'GpcsBack' THEN 'dist_back'
                WHEN 'StOf' THEN 'overage' WHEN 'StLs' THEN 'loss'
                WHEN 'StTransfer' THEN
                    CASE WHEN inout_flag = 1 THEN 'transfer'
                         WHEN inout_flag <> 1 THEN 'dist_back' END
           END AS family,
           count(*) AS times, min(goods_id) AS goods_id, sum(goods_qty) AS goods_qty
    FROM movement_quantities
    WHERE status = 1 AND source_id IS NOT NULL AND family IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT tenant, family, id AS line_id, coalesce(times, 0) AS postings,
           coalesce(abs(l.goods_qty), 0) AS bill_qty, coalesce(p.goods_qty, 0) AS ledger_qty,
           CASE WHEN l.id IS NULL THEN 'no_line'
                WHEN postings = 0 THEN 'unposted'
                WHEN postings > 1 THEN 'double_posted'
                WHEN l.goods_id IS DISTINCT FROM p.goods_id THEN 'goods_differ'
                WHEN ledger_qty <> bill_qty THEN 'quantity_differs' END AS finding
    FROM bill_lines l FULL JOIN posted p USING (tenant, family, id)
)
SELECT tenant, family, line_id, finding, postings, bill_qty, ledger_qty
FROM compared JOIN tenant_settings USING (tenant)
WHERE finding IS NOT NULL AND NOT third_party

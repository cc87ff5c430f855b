-- Each eligible movement that fits a flow, with its line, bill and supplier.
-- uses: screened_movements
WITH kinds AS (
    SELECT m.*, coalesce(m.source_entity = 'InitStqtyLst' AND s.has_dept, false) AS is_opening,
           CASE WHEN is_opening OR m.retail_flag IS NOT TRUE THEN NULL
                WHEN come_from = 'StTransfer' AND inout_flag = 1 THEN 'transfer'
                WHEN come_from = 'StTransfer' AND inout_flag <> 1 THEN 'dist_back'
                WHEN come_from = 'GpcsBack' THEN 'dist_back'
                WHEN come_from IN ('SuBack', 'SuPur') THEN 'purchase'
                WHEN come_from = 'ResaDoc' THEN 'sale'
                WHEN come_from = 'StOf' THEN 'overage'
                WHEN come_from = 'StLs' THEN 'loss' END AS family
    FROM screened_movements m JOIN stores s ON s.tenant = m.tenant AND s.id = m.create_dept_id
    WHERE failure IS NULL
), routed AS (
    SELECT m.tenant, m.id AS movement_id, m.family, l.id AS line_id, d.id AS doc_id,
           f.id AS supply_id, CAST(CASE
               WHEN is_opening THEN ('opening', 0)
               WHEN m.family IS NULL THEN NULL
               WHEN m.family = 'transfer' THEN ('transfer_in', 3)
               WHEN come_from = 'StTransfer' THEN ('transfer_back', 4)
               WHEN come_from = 'GpcsBack' THEN ('dist_return', 4)
               WHEN come_from = 'SuBack' AND f.self_flag THEN ('own_return', 4)
               WHEN come_from = 'SuBack' THEN ('purchase_return', 10)
               WHEN come_from = 'SuPur' AND f.self_flag THEN ('own_purchase', 3)
               WHEN come_from = 'SuPur' THEN ('purchase', 9)
               WHEN come_from = 'ResaDoc' AND d.resa_type = 1 THEN ('sale', 1)
               WHEN come_from = 'ResaDoc' AND d.resa_type = 2 THEN ('sale_return', 2)
               WHEN come_from = 'StOf' THEN ('overage', 7)
               WHEN come_from = 'StLs' THEN ('loss', 8)
           END AS STRUCT(flow VARCHAR, bill_type INTEGER)) AS route
    FROM kinds m
    LEFT JOIN bill_lines l ON l.tenant = m.tenant AND l.family = m.family AND l.id = m.source_id
    LEFT JOIN bill_docs d ON d.tenant = l.tenant AND d.family = l.family AND d.id = l.doc_id
    LEFT JOIN goods g ON g.tenant = m.tenant AND g.id = m.goods_id
    LEFT JOIN supply_firms f ON f.tenant = m.tenant AND f.id = CASE
        WHEN is_opening THEN NULL WHEN come_from = 'SuPur' THEN d.supply_id ELSE g.def_supply_id END
)
SELECT tenant, movement_id, route.flow, route.bill_type, family, line_id, doc_id, supply_id
FROM routed
WHERE route IS NOT NULL

-- The purchase and stock count lines that a single store posts, whatever their goods.
SELECT l.tenant,
       CASE WHEN l.family = 'overage' THEN 7 WHEN l.family = 'loss' THEN 8
            WHEN d.pur_type = 1 THEN 9 ELSE 10 END AS bill_type,
       ['StOf', 'StLs', 'SuPur', 'SuBack'][bill_type - 6] AS come_from, l.id AS source_id,
       coalesce(l.goods_id, 0) AS goods_id, d.busi_date::DATE AS busi_date,
       abs(l.goods_qty) AS goods_qty
FROM bill_lines l
LEFT JOIN bill_docs d ON d.tenant = l.tenant AND d.family = l.family AND d.id = l.doc_id
LEFT JOIN goods g ON g.tenant = l.tenant AND g.id = l.goods_id
LEFT JOIN supply_firms f ON f.tenant = l.tenant AND f.id = g.def_supply_id
WHERE l.goods_qty IS NOT NULL AND (
    l.family IN ('overage', 'loss')
    OR l.family = 'purchase' AND d.pur_type IN (1, 2) AND f.self_flag IS NOT TRUE
)

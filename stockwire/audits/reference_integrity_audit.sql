-- Null and dangling ids per tenant and link.
WITH links (tenant, link, id, target) AS (
    SELECT tenant, 'movements.goods_id', goods_id, 'goods' FROM movements
    UNION ALL SELECT tenant, 'bill_lines.goods_id', goods_id, 'goods' FROM bill_lines
    UNION ALL SELECT tenant, 'code_map.goods_id', goods_id, 'goods' FROM code_map
    UNION ALL SELECT tenant, 'movements.create_dept_id', create_dept_id, 'stores' FROM movements
    UNION ALL SELECT tenant, 'movement_lines.doc_id', doc_id, 'movements' FROM movement_lines
    UNION ALL SELECT tenant, 'bill_lines.doc_id', doc_id, 'bills of ' || family FROM bill_lines
    UNION ALL SELECT tenant, 'bill_lines.lot_id', lot_id, 'lots' FROM bill_lines
    UNION ALL SELECT tenant, 'goods.def_supply_id', def_supply_id, 'supply_firms' FROM goods
), targets (tenant, id, target) AS (
    SELECT tenant, id, 'goods' FROM goods
    UNION ALL SELECT tenant, id, 'stores' FROM stores
    UNION ALL SELECT tenant, id, 'movements' FROM movements
    UNION ALL SELECT tenant, id, 'bills of ' || family FROM bill_docs
    UNION ALL SELECT tenant, id, 'lots' FROM lots
    UNION ALL SELECT tenant, id, 'supply_firms' FROM supply_firms
)
SELECT tenant, link, count(*) AS checked_rows, count(*) - count(l.id) AS null_rows,
       count(l.id) - count(t.id) AS dangling_rows,
       count(DISTINCT (target, l.id)) FILTER (l.id IS NOT NULL AND t.id IS NULL) AS missing_ids
FROM links l LEFT JOIN targets t USING (tenant, target, id)
GROUP BY ALL

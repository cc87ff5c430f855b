-- One row per opening movement and distinct code of its goods.
-- uses: eligible_movements, movement_quantities, tenant_settings
SELECT e.tenant, e.movement_id, c.yb_goods_code AS goods_code, s.shop_code AS retail_code,
       s.retail_name, g.goods_code AS erp_goods_code, g.goods_name, g.goods_spec, g.goods_type,
       g.goods_unit, g.rx_flag AS goods_rx_flag, sum(m.goods_qty) AS goods_qty, t.software_name,
       TIMESTAMP '2024-01-01' AS upload_date, TIMESTAMP '2024-01-01' AS create_date
FROM eligible_movements e
JOIN movement_quantities m ON m.tenant = e.tenant AND m.id = e.movement_id
JOIN stores s ON s.tenant = e.tenant AND s.id = e.store_id
JOIN code_map c ON c.tenant = e.tenant AND c.goods_id = e.goods_id
JOIN tenant_settings t ON t.tenant = e.tenant
LEFT JOIN goods g ON g.tenant = e.tenant AND g.id = e.goods_id
WHERE m.source_entity = 'InitStqtyLst' AND s.has_dept
GROUP BY ALL

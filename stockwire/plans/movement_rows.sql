-- The movement report's rows, each with a `trace` of what it was made from.
-- uses: movement_routing, settlement_cleaning, tenant_settings
SELECT r.tenant, r.movement_id AS busi_doc_id, 0::BIGINT AS busi_dtl_id, r.bill_type, d.busi_date,
       d.document_code, f.supply_name, s.shop_code AS retail_code, s.retail_name,
       c.yb_goods_code AS goods_code, g.goods_code AS erp_goods_code, g.goods_name, g.goods_spec,
       g.goods_type, g.goods_unit, g.rx_flag AS goods_rx_flag,
       coalesce(abs(l.goods_qty), 0) AS goods_qty,
       coalesce(abs(if(r.family = 'loss', l.sk_unit_price, l.unit_price)), 0) AS unit_price,
       coalesce(abs(CASE r.family WHEN 'sale' THEN l.real_money WHEN 'loss' THEN l.sk_amount_money
                    ELSE l.amount_money END), 0) AS money,
       b.lot_no,
       if(year(b.prod_date) BETWEEN 1000 AND 2099, b.prod_date, DATE '2024-01-01') AS prod_date,
       if(year(b.invalid_date) BETWEEN 1000 AND 2099, b.invalid_date, DATE '2099-01-01')
           AS invalid_date,
       t.software_name, t.customerid, t.customerurl,
       {flow: r.flow, line_id: r.line_id, doc_id: r.doc_id, programme: c.yb_type_code,
        enrollments: len(s.enrollments)} AS trace
FROM movement_routing r
JOIN movements m ON m.tenant = r.tenant AND m.id = r.movement_id
JOIN tenant_settings t ON t.tenant = r.tenant
JOIN (SELECT *, unnest(enrollments) FROM stores) s
  ON s.tenant = r.tenant AND s.id = m.create_dept_id
LEFT JOIN bill_lines l ON l.tenant = r.tenant AND l.family = r.family AND l.id = r.line_id
LEFT JOIN bill_docs d ON d.tenant = r.tenant AND d.family = r.family AND d.id = r.doc_id
LEFT JOIN goods g ON g.tenant = r.tenant AND g.id = m.goods_id
LEFT JOIN supply_firms f ON f.tenant = r.tenant AND f.id = r.supply_id
LEFT JOIN lots b ON b.tenant = r.tenant AND b.id = l.lot_id
JOIN code_map c ON c.tenant = r.tenant AND c.yb_goods_code <> ''
 AND c.goods_id = if(m.come_from IN ('StTransfer', 'SuBack', 'GpcsBack'), g.id, l.goods_id)
WHERE r.flow <> 'opening' AND NOT EXISTS (
    SELECT 1 FROM settlement_cleaning v
    WHERE r.family = 'sale' AND v.tenant = r.tenant AND v.doc_id = r.doc_id AND NOT v.valid
)

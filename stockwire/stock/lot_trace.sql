-- Receipts and sales of each batch of an insured product, across tenants.
-- uses: billed_lines, programme_codes
SELECT goods_code, lot_no, count(DISTINCT l.tenant) AS tenants,
       count(DISTINCT (l.tenant, create_dept_id)) FILTER (create_dept_id IS NOT NULL) AS stores,
       coalesce(sum(abs(goods_qty)) FILTER (family <> 'sale'), 0) AS received_qty,
       coalesce(sum(abs(goods_qty)) FILTER (family = 'sale'), 0) AS sold_qty,
       count(DISTINCT yb_id_card) FILTER (family = 'sale' AND yb_id_card <> '') AS buyers,
       min(busi_date) AS first_seen, max(busi_date) AS last_seen
FROM billed_lines l
JOIN programme_codes USING (tenant, goods_id)
JOIN lots b ON b.tenant = l.tenant AND b.id = l.lot_id AND b.lot_no <> ''
WHERE family IN ('transfer', 'dist_delivery') OR family = 'purchase' AND pur_type = 1
   OR family = 'sale' AND resa_type = 1
GROUP BY ALL

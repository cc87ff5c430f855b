-- The movements that third-party tenants' depot deliveries and returns imply.
-- uses: postable_lines, third_party_stores
SELECT l.tenant, if(family = 'dist_delivery', 3, 4) AS bill_type,
       if(family = 'dist_delivery', 'StTransfer', 'GpcsBack') AS come_from, line_id AS source_id,
       s.id AS store_id, goods_id, busi_date::DATE AS busi_date, abs(goods_qty) AS goods_qty
FROM postable_lines l JOIN third_party_stores s
  ON s.tenant = l.tenant AND s.id = if(family = 'dist_delivery', retail_id, create_dept_id)
WHERE family IN ('dist_delivery', 'dist_back') AND has_goods_row

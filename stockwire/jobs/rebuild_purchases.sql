-- The movements that third-party chains' trade with outside suppliers implies.
-- uses: postable_lines, third_party_stores
SELECT l.tenant, if(pur_type = 1, 9, 10) AS bill_type,
       if(pur_type = 1, 'SuPur', 'SuBack') AS come_from, line_id AS source_id,
       if(pur_type = 1, s.id, coalesce(dept_id, 0)) AS store_id, goods_id,
       busi_date::DATE AS busi_date, abs(goods_qty) AS goods_qty
FROM postable_lines l
JOIN third_party_stores s ON s.tenant = l.tenant AND s.id = l.create_dept_id AND s.in_chain
ANTI JOIN supply_firms f
  ON f.tenant = l.tenant AND f.id = if(pur_type = 1, supply_id, def_supply_id) AND f.self_flag
WHERE family = 'purchase' AND (pur_type = 1 OR pur_type = 2 AND has_goods_row)

-- The movements that third-party chains' stock counts imply.
-- uses: postable_lines, third_party_stores
SELECT l.tenant, if(family = 'overage', 7, 8) AS bill_type,
       if(family = 'overage', 'StOf', 'StLs') AS come_from, line_id AS source_id, s.id AS store_id,
       goods_id, busi_date::DATE AS busi_date, abs(goods_qty) AS goods_qty
FROM postable_lines l
JOIN third_party_stores s ON s.tenant = l.tenant AND s.id = l.create_dept_id AND s.in_chain
WHERE family IN ('overage', 'loss')

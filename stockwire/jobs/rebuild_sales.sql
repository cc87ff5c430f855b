-- The movements that third-party tenants' till bills imply.
-- uses: postable_lines, third_party_stores
SELECT l.tenant, resa_type AS bill_type, 'ResaDoc' AS come_from, line_id AS source_id,
       s.id AS store_id, goods_id, busi_date::DATE AS busi_date, abs(goods_qty) AS goods_qty
FROM postable_lines l JOIN third_party_stores s ON s.tenant = l.tenant AND s.id = l.retail_id
WHERE family = 'sale' AND resa_type IN (1, 2)

-- The lines sold after their lot's expiry date.
-- uses: billed_lines
SELECT l.tenant, line_id, retail_id AS store_id, goods_id, lot_no, busi_date::DATE AS sold_on,
       invalid_date, (sold_on - invalid_date)::INTEGER AS days_expired,
       coalesce(abs(goods_qty), 0) AS goods_qty
FROM billed_lines l JOIN lots b ON b.tenant = l.tenant AND b.id = l.lot_id
WHERE family = 'sale' AND resa_type = 1 AND year(invalid_date) BETWEEN 1000 AND 2099
  AND days_expired > 0

-- The lots in stock that expire within 90 days.
-- uses: billed_lines
SELECT l.tenant, create_dept_id AS store_id, goods_id, lot_id, lot_no, invalid_date,
       (invalid_date - DATE '2024-01-01')::INTEGER AS days_left,
       sum(abs(goods_qty)::DECIMAL(28, 4) * CASE
           WHEN family IN ('transfer', 'dist_delivery', 'overage') THEN 1
           WHEN family IN ('dist_back', 'loss') THEN -1
           WHEN family = 'purchase' THEN CASE pur_type WHEN 1 THEN 1 WHEN 2 THEN -1 END
           WHEN family = 'sale' THEN CASE resa_type WHEN 1 THEN -1 WHEN 2 THEN 1 END
       END) AS on_hand
FROM billed_lines l JOIN lots b ON b.tenant = l.tenant AND b.id = l.lot_id
WHERE goods_id IS NOT NULL AND create_dept_id IS NOT NULL AND year(invalid_date) >= 1000
  AND days_left <= 90
GROUP BY ALL
HAVING on_hand > 0

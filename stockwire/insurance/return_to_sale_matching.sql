-- Each return on a card with the latest sale of that product on the card up to then.
-- uses: billed_lines
WITH card_lines AS (
    SELECT tenant, medical_insurance_no AS card, goods_id, line_id, busi_date, resa_type,
           coalesce(abs(goods_qty), 0) AS quantity
    FROM billed_lines
    WHERE family = 'sale' AND goods_id IS NOT NULL AND busi_date IS NOT NULL
      AND medical_insurance_no <> ''
)
SELECT DISTINCT ON (r.tenant, r.line_id)
       r.tenant, r.line_id AS return_line_id, r.goods_id, r.busi_date AS returned_at,
       s.line_id AS sale_line_id, s.busi_date AS sold_at, r.quantity > s.quantity AS exceeds_sale
FROM card_lines r
LEFT JOIN card_lines s ON s.tenant = r.tenant AND s.card = r.card AND s.goods_id = r.goods_id
 AND s.resa_type = 1 AND s.busi_date <= r.busi_date
WHERE r.resa_type = 2
ORDER BY s.busi_date DESC, s.line_id DESC

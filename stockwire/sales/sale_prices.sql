-- The absolute price of each priced sale line of an insured product.
-- uses: programme_codes
SELECT tenant, id AS line_id, goods_code, abs(unit_price) AS unit_price
FROM bill_lines JOIN programme_codes USING (tenant, goods_id)
WHERE family = 'sale' AND unit_price <> 0

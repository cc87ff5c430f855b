-- Billed lines of insured, visible goods that have a quantity, once per code of their goods.
-- uses: billed_lines, programme_codes
SELECT l.*, g.id IS NOT NULL AS has_goods_row, g.def_supply_id
FROM billed_lines l
JOIN programme_codes USING (tenant, goods_id)
JOIN code_map c USING (tenant, goods_id)
LEFT JOIN goods g ON g.tenant = l.tenant AND g.id = l.goods_id
WHERE c.yb_goods_code <> '' AND g.is_hidden IS NOT TRUE AND l.goods_qty IS NOT NULL

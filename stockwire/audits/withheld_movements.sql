-- The routed sales whose bill has an amount text that is no number.
-- uses: movement_routing, settlement_cleaning, billed_lines
SELECT tenant, movement_id, doc_id, document_code, l.yb_sb_money, l.yb_db_money,
       coalesce(abs(real_money), 0) AS money
FROM movement_routing
JOIN billed_lines l USING (tenant, family, line_id, doc_id)
JOIN settlement_cleaning USING (tenant, doc_id)
WHERE family = 'sale' AND NOT valid

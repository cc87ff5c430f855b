-- The report rows of sales and their returns, with the settlement columns.
-- uses: movement_rows, settlement_cleaning
SELECT r.* EXCLUDE (trace), v.yb_cash_money, d.yb_id_card, v.yb_pay_flag, v.yb_pay_money,
       d.user_code AS yb_user_code, d.yb_user_name, v.yb_resa_sex, d.yb_invoice_no, d.yb_trade_no,
       d.yb_cycle_no, d.medical_insurance_no AS medical_card_number, v.yb_own_pay, v.yb_own_expense,
       v.yb_tc_money, v.yb_gwy_money, v.yb_sb_money, v.yb_db_money, d.yb_person_type, d.yb_area,
       v.yb_pay_money AS individual_account_pay, coalesce(abs(l.resa_price), 0) AS resa_price,
       coalesce(abs(l.pack_qty), 0) AS pack_qty, l.pack_name,
       r.goods_qty::DECIMAL(20, 4) * r.unit_price AS receive_money
FROM movement_rows r
JOIN bill_lines l ON l.tenant = r.tenant AND l.family = 'sale' AND l.id = r.trace.line_id
JOIN bill_docs d ON d.tenant = r.tenant AND d.family = 'sale' AND d.id = r.trace.doc_id
JOIN settlement_cleaning v ON v.tenant = r.tenant AND v.doc_id = d.id
WHERE r.bill_type IN (1, 2)

-- Each claim after the first with the same transaction number.
-- uses: settled_bills
SELECT tenant, id AS doc_id, yb_trade_no, row_number() OVER in_time AS claim_no,
       first(tenant) OVER in_time AS first_tenant, first(id) OVER in_time AS first_doc_id,
       coalesce(abs(yb_pay_money), 0) AS account_money
FROM settled_bills
WHERE resa_type = 1 AND yb_trade_no <> ''
WINDOW in_time AS (PARTITION BY yb_trade_no ORDER BY busi_date NULLS LAST, tenant, id)
QUALIFY claim_no > 1

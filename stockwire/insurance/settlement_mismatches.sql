-- The insured bills whose payments miss the total of their lines.
WITH payments AS (
    SELECT tenant, id AS doc_id, unnest(
        [yb_pay_money, yb_cash_money, yb_tc_money, yb_gwy_money] || [
            TRY_CAST(raw AS DECIMAL(18, 4)) FOR raw IN [yb_sb_money, yb_db_money]
            IF regexp_full_match(raw, '[+-]?[0-9]{1,14}([.][0-9]{1,4})?')
        ]
    ) AS amount
    FROM bill_docs
    WHERE family = 'sale' AND yb_pay_flag
), totals AS (
    SELECT tenant, doc_id, coalesce(sum(abs(amount)), 0) AS paid, (
        SELECT coalesce(sum(abs(real_money)), 0) FROM bill_lines l
        WHERE l.tenant = p.tenant AND l.family = 'sale' AND l.doc_id = p.doc_id
    ) AS billed
    FROM payments p
    GROUP BY tenant, doc_id
)
SELECT *, paid - billed AS difference FROM totals WHERE abs(difference) > 0.01

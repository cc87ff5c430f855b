-- Each till bill's insurance flags and amounts, without signs and nulls.
WITH texts AS (
    SELECT *, list_transform([yb_sb_money, yb_db_money], lambda raw: CASE
        WHEN raw IS NULL OR raw = '' THEN '0'
        WHEN NOT regexp_full_match(raw, '[+-]?[0-9]+([.][0-9]+)?') THEN NULL
        WHEN raw LIKE '-%' AND regexp_matches(raw, '[1-9]') THEN raw[2:]
        ELSE raw END) AS cleaned
    FROM bill_docs
    WHERE family = 'sale'
)
SELECT tenant, id AS doc_id, cleaned[1] IS NOT NULL AND cleaned[2] IS NOT NULL AS valid,
       CASE WHEN yb_pay_flag THEN 1 ELSE 0 END AS yb_pay_flag,
       coalesce(yb_resa_sex, 0) AS yb_resa_sex,
       coalesce(abs(yb_pay_money), 0) AS yb_pay_money,
       coalesce(abs(yb_cash_money), 0) AS yb_cash_money,
       coalesce(abs(yb_tc_money), 0) AS yb_tc_money,
       coalesce(abs(yb_gwy_money), 0) AS yb_gwy_money,
       coalesce(abs(yb_own_pay), 0) AS yb_own_pay,
       coalesce(abs(yb_own_expense), 0) AS yb_own_expense,
       cleaned[1] AS yb_sb_money, cleaned[2] AS yb_db_money
FROM texts

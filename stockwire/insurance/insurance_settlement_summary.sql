-- What each fund paid, net of refunds.
-- uses: settled_bills
SELECT tenant, date_trunc('month', busi_date)::DATE AS month, yb_area, yb_person_type,
       count(*) FILTER (resa_type = 1) AS sale_bills,
       count(*) FILTER (resa_type = 2) AS return_bills,
       count(DISTINCT nullif(yb_id_card, '')) AS persons,
       coalesce(sum(sign * abs(yb_pay_money)), 0) AS account_money,
       coalesce(sum(sign * abs(yb_cash_money)), 0) AS cash_money,
       coalesce(sum(sign * abs(yb_tc_money)), 0) AS pooled_money,
       coalesce(sum(sign * abs(yb_gwy_money)), 0) AS civil_money
FROM settled_bills
GROUP BY ALL

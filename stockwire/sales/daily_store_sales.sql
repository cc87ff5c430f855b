-- Each store's takings per day.
WITH days AS (
    SELECT d.tenant, retail_id AS store_id, busi_date::DATE AS sale_date,
           count(DISTINCT d.id) FILTER (resa_type = 1) AS sale_bills,
           count(DISTINCT d.id) FILTER (resa_type = 2) AS return_bills,
           coalesce(sum(abs(real_money)) FILTER (resa_type = 1), 0) AS sale_money,
           coalesce(sum(abs(real_money)) FILTER (resa_type = 2), 0) AS return_money,
           coalesce(sum(abs(real_money)) FILTER (resa_type = 1 AND yb_pay_flag), 0)
               AS insured_money,
           coalesce(sum(abs(goods_qty::DECIMAL(20, 4) * unit_price)) FILTER (resa_type = 1), 0)
               AS receivable
    FROM bill_docs d
    LEFT JOIN bill_lines l ON l.tenant = d.tenant AND l.family = d.family AND l.doc_id = d.id
    WHERE d.family = 'sale' AND resa_type IN (1, 2) AND retail_id IS NOT NULL
      AND busi_date IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (insured_money, receivable), sale_money - return_money AS net_money,
       insured_money, receivable
FROM days

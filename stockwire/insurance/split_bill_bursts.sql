-- The runs of claims on one card and store that are at most ten minutes apart.
-- uses: settled_bills
WITH gaps AS (
    SELECT tenant, retail_id AS store_id, medical_insurance_no AS card, busi_date, yb_pay_money,
           busi_date > lag(busi_date) OVER (
               PARTITION BY tenant, retail_id, medical_insurance_no ORDER BY busi_date
           ) + INTERVAL 600 SECONDS AS breaks
    FROM settled_bills
    WHERE resa_type = 1 AND retail_id IS NOT NULL AND busi_date IS NOT NULL
      AND medical_insurance_no <> ''
), bursts AS (
    SELECT *, count(*) FILTER (breaks) OVER (
        PARTITION BY tenant, store_id, card ORDER BY busi_date
    ) AS burst
    FROM gaps
)
SELECT tenant, store_id, card, min(busi_date) AS started_at, max(busi_date) AS ended_at,
       count(*) AS bills, coalesce(sum(abs(yb_pay_money)), 0) AS account_money
FROM bursts
GROUP BY tenant, store_id, card, burst
HAVING count(*) > 1

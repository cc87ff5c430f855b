-- Each store's monthly losses and overages against its sales.
-- uses: billed_lines
WITH months AS (
    SELECT tenant, create_dept_id AS store_id, date_trunc('month', busi_date)::DATE AS month,
           coalesce(sum(abs(sk_amount_money)) FILTER (family = 'loss'), 0) AS loss_money,
           coalesce(sum(abs(amount_money)) FILTER (family = 'overage'), 0) AS overage_money,
           coalesce(sum(abs(real_money)) FILTER (family = 'sale'), 0) AS sale_money
    FROM billed_lines
    WHERE create_dept_id IS NOT NULL AND busi_date IS NOT NULL
      AND (family IN ('loss', 'overage') OR family = 'sale' AND resa_type = 1)
    GROUP BY ALL
)
SELECT *, (loss_money - overage_money)::DOUBLE / nullif(sale_money, 0) AS shrinkage_rate FROM months

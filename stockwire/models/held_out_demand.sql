-- Each store's demand on the held-out days, and its mean over the training days.
-- uses: billed_lines
WITH demand AS (
    SELECT tenant, retail_id AS store_id, busi_date::DATE AS sale_date,
           coalesce(sum(abs(goods_qty)), 0) AS quantity
    FROM billed_lines
    WHERE family = 'sale' AND resa_type = 1 AND retail_id IS NOT NULL
    GROUP BY ALL
), held_out AS (
    SELECT tenant, store_id, sum(quantity)::DOUBLE / 337 AS baseline_qty,
           DATE '2023-12-04' + unnest(range(28))::INTEGER AS sale_date
    FROM demand
    WHERE demand.sale_date BETWEEN '2023-01-01' AND '2023-12-03'
    GROUP BY tenant, store_id
)
SELECT tenant, store_id, sale_date, coalesce(quantity, 0) AS actual_qty, baseline_qty
FROM held_out LEFT JOIN demand USING (tenant, store_id, sale_date)

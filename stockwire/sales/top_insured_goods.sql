-- Each month's ten best-selling insured products.
-- uses: billed_lines, programme_codes
WITH products AS (
    SELECT date_trunc('month', busi_date)::DATE AS month, goods_code,
           coalesce(sum(abs(real_money)), 0) AS money,
           coalesce(sum(abs(goods_qty)), 0) AS goods_qty,
           count(DISTINCT tenant) AS tenants
    FROM billed_lines JOIN programme_codes USING (tenant, goods_id)
    WHERE family = 'sale' AND resa_type = 1 AND busi_date IS NOT NULL
    GROUP BY ALL
)
SELECT month, row_number() OVER (PARTITION BY month ORDER BY money DESC, goods_code)::INTEGER
    AS place,
       goods_code, money, goods_qty, tenants
FROM products
QUALIFY place <= 10

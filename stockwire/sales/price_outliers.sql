-- The sale lines priced above twice or below half their product's median.
-- uses: sale_prices
WITH medians AS (
    SELECT goods_code, list_sort(list(unit_price))[(count(*) + 1) // 2] AS median_price
    FROM sale_prices
    GROUP BY goods_code
)
SELECT *, CASE WHEN unit_price > median_price::DECIMAL(28, 4) * 2 THEN 'high'
               WHEN unit_price < median_price::DECIMAL(28, 4) * 0.5 THEN 'low' END AS side
FROM sale_prices JOIN medians USING (goods_code)
WHERE side IS NOT NULL

-- Each product's stock and costs after going through its purchases and sales one by one.
-- uses: billed_lines
WITH RECURSIVE trades AS MATERIALIZED (
    SELECT tenant, goods_id, family = 'sale' AS sells, abs(goods_qty) AS quantity,
           abs(unit_price)::DOUBLE AS price,
           row_number() OVER (
               PARTITION BY tenant, goods_id ORDER BY busi_date, family = 'sale', line_id
           ) AS step
    FROM billed_lines
    WHERE goods_id IS NOT NULL AND goods_qty <> 0 AND busi_date IS NOT NULL AND (
        family = 'sale' AND resa_type = 1
        OR family = 'purchase' AND pur_type = 1 AND unit_price IS NOT NULL
    )
), states (tenant, goods_id, step, stock_qty, unit_cost, cost_of_sales, uncovered_qty) AS (
    SELECT DISTINCT tenant, goods_id, 0::BIGINT, 0::DECIMAL(28, 4), 0::DOUBLE, 0::DOUBLE,
           0::DECIMAL(28, 4)
    FROM trades
    UNION ALL
    SELECT t.tenant, t.goods_id, t.step,
           if(sells, greatest(stock_qty - quantity, 0), stock_qty + quantity),
           if(sells, unit_cost,
               (stock_qty * unit_cost + quantity * price) / (stock_qty + quantity)),
           cost_of_sales + if(sells, quantity * unit_cost, 0),
           uncovered_qty + if(sells, greatest(quantity - stock_qty, 0), 0)
    FROM states s
    JOIN trades t ON t.tenant = s.tenant AND t.goods_id = s.goods_id AND t.step = s.step + 1
)
SELECT DISTINCT ON (tenant, goods_id) * EXCLUDE (step) FROM states ORDER BY step DESC

-- Purchases and returns per supplier.
-- uses: billed_lines
WITH suppliers AS (
    SELECT l.tenant, supply_id, supply_name, self_flag IS TRUE AS own_depot,
           count(DISTINCT doc_id) AS bills, count(DISTINCT goods_id) AS products,
           coalesce(sum(abs(amount_money)) FILTER (pur_type = 1), 0) AS purchase_money,
           coalesce(sum(abs(amount_money)) FILTER (pur_type = 2), 0) AS return_money
    FROM billed_lines l LEFT JOIN supply_firms f ON f.tenant = l.tenant AND f.id = l.supply_id
    WHERE family = 'purchase' AND pur_type IN (1, 2)
    GROUP BY ALL
)
SELECT *, purchase_money::DOUBLE / nullif(sum(purchase_money) OVER (PARTITION BY tenant), 0)
    AS purchase_share
FROM suppliers

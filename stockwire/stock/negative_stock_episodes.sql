-- Each run of days with a balance below zero.
-- uses: stock_changes
WITH days AS (
    SELECT DISTINCT tenant, store_id, goods_id, busi_date, sum(received - issued) OVER (
        PARTITION BY tenant, store_id, goods_id ORDER BY busi_date
    ) AS balance
    FROM stock_changes
    WHERE busi_date IS NOT NULL
)
SELECT d.tenant, d.store_id, d.goods_id, min(d.busi_date) AS start_date,
       r.busi_date AS recovered_date, min(d.balance) AS lowest_balance, count(*) AS active_days
FROM (FROM days WHERE balance < 0) d
ASOF LEFT JOIN (FROM days WHERE balance >= 0) r ON r.tenant = d.tenant AND r.store_id = d.store_id
 AND r.goods_id = d.goods_id AND d.busi_date < r.busi_date
GROUP BY ALL

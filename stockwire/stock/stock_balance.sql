-- Stock on hand per store and product.
-- uses: stock_changes
SELECT tenant, store_id, goods_id, count(*) AS movements, sum(received) AS qty_in,
       sum(issued) AS qty_out, sum(received - issued) AS balance, max(busi_date) AS last_date
FROM stock_changes
GROUP BY ALL

-- The chains' purchases and stock counts as rebuilt, and as booked to their highest store.
-- uses: rebuild_purchases, rebuild_stock_counts, back_office_lines, third_party_stores
WITH postings AS (
    SELECT *, false AS forced FROM (FROM rebuild_purchases UNION ALL FROM rebuild_stock_counts)
    UNION ALL BY NAME
    SELECT *, true AS forced FROM back_office_lines JOIN (
        SELECT tenant, max(id) AS store_id FROM third_party_stores WHERE in_chain GROUP BY tenant
    ) USING (tenant)
), totals AS (
    SELECT tenant, store_id, bill_type, count(*) FILTER (NOT forced) AS movements,
           count(*) FILTER (forced) AS forced_movements, sum(if(forced, 0, goods_qty)) AS goods_qty,
           sum(if(forced, goods_qty, 0)) AS forced_qty
    FROM postings
    GROUP BY ALL
)
SELECT * FROM totals WHERE movements <> forced_movements OR goods_qty <> forced_qty

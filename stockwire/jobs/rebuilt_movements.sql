-- All movements of a rebuild, with ids that continue after the tenant's stored ones.
-- uses: rebuild_opening, rebuild_sales, rebuild_distribution, rebuild_purchases
-- uses: rebuild_stock_counts, rebuild_single_store, billed_lines
WITH postings AS (
    FROM rebuild_opening UNION ALL FROM rebuild_sales UNION ALL FROM rebuild_distribution
    UNION ALL FROM rebuild_purchases UNION ALL FROM rebuild_stock_counts
    UNION ALL FROM rebuild_single_store
), bill_types (turn, bill_type, family) AS (
    VALUES (1, 0, NULL), (2, 3, 'dist_delivery'), (3, 10, 'purchase'), (4, 2, 'sale'),
           (5, 1, 'sale'), (6, 9, 'purchase'), (7, 4, 'dist_back'), (8, 7, 'overage'),
           (9, 8, 'loss')
), placed AS (
    SELECT p.*, row_number() OVER (
        PARTITION BY p.tenant
        ORDER BY turn, coalesce(l.busi_date, p.busi_date) NULLS LAST, source_id, store_id,
                 p.goods_id
    ) AS place
    FROM postings p
    JOIN bill_types t USING (bill_type)
    LEFT JOIN billed_lines l
      ON l.tenant = p.tenant AND l.family = t.family AND l.line_id = source_id
)
SELECT *,
       place + (SELECT coalesce(max(id), 0) FROM movements WHERE tenant = p.tenant) AS movement_id,
       place + (SELECT coalesce(max(id), 0) FROM movement_lines WHERE tenant = p.tenant) AS line_id
FROM placed p

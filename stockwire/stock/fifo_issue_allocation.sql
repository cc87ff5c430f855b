-- Each issue's overlap with each receipt, and what it takes beyond all of them.
-- uses: stock_changes
WITH laid AS (
    SELECT *, sum(received) OVER so_far AS received_to, sum(issued) OVER so_far AS issued_to,
           sum(received) OVER (PARTITION BY tenant, store_id, goods_id) AS all_received
    FROM stock_changes
    WHERE busi_date IS NOT NULL AND received + issued > 0
    WINDOW so_far AS (PARTITION BY tenant, store_id, goods_id ORDER BY busi_date, id)
), shares AS (
    SELECT tenant, i.id AS issue_id, r.id AS receipt_id, store_id, goods_id,
           least(i.issued_to, r.received_to)
               - greatest(i.issued_to - i.issued, r.received_to - r.received) AS goods_qty,
           (i.busi_date - r.busi_date)::INTEGER AS days_held
    FROM laid i JOIN laid r USING (tenant, store_id, goods_id)
    WHERE i.issued > 0 AND r.received > 0
    UNION ALL
    SELECT tenant, id, NULL, store_id, goods_id, least(issued, issued_to - all_received), NULL
    FROM laid
)
SELECT * FROM shares WHERE goods_qty > 0

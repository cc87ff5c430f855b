-- The totals of three uploads, of which the first sees only the first half year's movements.
-- uses: report_entries
WITH reported AS (
    SELECT r.*, unnest(CASE
        WHEN m.source_entity = 'InitStqtyLst'
            THEN if(m.created_at < '2023-07-01', [1, 2, 3], [2, 3])
        ELSE if(m.created_at < '2023-07-01', [1], [2]) END) AS run_no
    FROM report_entries r JOIN movements m ON m.tenant = r.tenant AND m.id = r.movement_id
)
SELECT run_no, tenant, bill_type, count(*) AS report_rows, count(DISTINCT movement_id) AS movements,
       coalesce(sum(goods_qty), 0) AS goods_qty
FROM reported
GROUP BY ALL

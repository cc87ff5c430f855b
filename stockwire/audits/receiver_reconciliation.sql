-- The first finding for each movement on which the receiver and the ledger disagree.
-- uses: due_rows, tenant_settings
WITH sides AS (
    SELECT tenant, busi_doc_id AS movement_id, received_at IS NOT NULL AS held, received_at, money,
           to_json(row(bill_type, busi_date, retail_code, goods_code, goods_qty, money))::VARCHAR AS c
    FROM (FROM due_rows UNION ALL BY NAME FROM received_rows)
    WHERE tenant IN (SELECT tenant FROM tenant_settings WHERE NOT third_party)
), counted AS (
    SELECT tenant, movement_id, count(*) FILTER (NOT held) AS due_rows,
           count(*) FILTER (held) AS held_rows,
           coalesce(sum(money) FILTER (NOT held), 0) AS due_money,
           coalesce(sum(money) FILTER (held), 0) AS held_money,
           count(DISTINCT received_at) AS arrivals,
           list(c ORDER BY c) FILTER (held) <> list(c ORDER BY c) FILTER (NOT held) AS differs
    FROM sides GROUP BY ALL
)
SELECT c.tenant, movement_id, CASE
    WHEN held_rows = 0 THEN if(m.yb_complete_flag, 'lost', NULL)
    WHEN m.id IS NULL THEN 'no_movement'
    WHEN m.yb_complete_flag IS NOT TRUE THEN 'unmarked'
    WHEN due_rows = 0 THEN 'not_due'
    WHEN arrivals > 1 THEN 'sent_twice'
    WHEN differs THEN 'differs'
END AS finding, due_rows, held_rows, due_money, held_money
FROM counted c LEFT JOIN movements m ON m.tenant = c.tenant AND m.id = c.movement_id
WHERE finding IS NOT NULL

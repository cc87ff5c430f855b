-- What each tenant has in the three ledger tables after one undisturbed rebuild.
-- uses: rebuilt_movements, enroll_stores, tenant_settings
WITH replaced AS (
    SELECT tenant FROM tenant_settings WHERE third_party
), contents AS (
    SELECT tenant, 1 AS movement, 1 AS line, goods_qty FROM rebuilt_movements
    UNION ALL BY NAME
    SELECT tenant, 1 AS movement FROM movements WHERE tenant NOT IN (FROM replaced)
    UNION ALL BY NAME
    SELECT l.tenant, 1 AS line, l.goods_qty, m.id IS NULL AS is_orphan
    FROM movement_lines l LEFT JOIN movements m ON m.tenant = l.tenant AND m.id = l.doc_id
    WHERE l.tenant NOT IN (FROM replaced)
    UNION ALL BY NAME
    SELECT tenant, 1 AS enrollment FROM enroll_stores
)
SELECT tenant, count(movement) AS movements, count(line) AS lines, count(enrollment) AS enrollments,
       coalesce(sum(goods_qty), 0) AS goods_qty, count(*) FILTER (is_orphan) AS orphan_lines
FROM contents
GROUP BY tenant

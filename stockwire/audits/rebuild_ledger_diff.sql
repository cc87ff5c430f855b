-- The source rows on which the stored and the rebuilt ledger differ.
-- uses: movement_quantities, rebuilt_movements, tenant_settings
WITH sides AS (
    SELECT tenant, come_from, source_id, id AS old_id, goods_qty AS old_goods_qty
    FROM movement_quantities JOIN tenant_settings USING (tenant)
    WHERE third_party
    UNION ALL BY NAME
    SELECT tenant, come_from, source_id, movement_id, goods_qty FROM rebuilt_movements
), compared AS (
    SELECT tenant, come_from, source_id, count(old_id) AS old_movements,
           count(movement_id) AS new_movements, coalesce(sum(old_goods_qty), 0) AS old_qty,
           coalesce(sum(goods_qty), 0) AS new_qty
    FROM sides
    GROUP BY ALL
)
SELECT tenant, come_from, source_id,
       CASE WHEN old_movements = 0 THEN 'added' WHEN new_movements = 0 THEN 'removed'
            ELSE 'changed' END AS change,
       old_movements, new_movements, old_qty, new_qty
FROM compared
WHERE old_movements <> new_movements OR old_qty <> new_qty

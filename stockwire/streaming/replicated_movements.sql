-- The ledger after all changes, with the change that decided on each movement.
SELECT tenant, id, * EXCLUDE (tenant, id, deleted)
FROM (
    SELECT DISTINCT ON (tenant, id) * FROM (FROM main.movements UNION ALL BY NAME FROM movement_changes)
    ORDER BY changed_at DESC NULLS LAST, change_id DESC
)
WHERE deleted IS NOT TRUE

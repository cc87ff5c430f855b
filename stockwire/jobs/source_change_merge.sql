-- What the last change of each changed row does to the stored one.
WITH changes AS (
    SELECT 'movements' AS table_name, tenant, NULL::VARCHAR AS family, id, change_id, changed_at,
           deleted, to_json(row(*COLUMNS(* EXCLUDE (change_id, changed_at, deleted)))) AS content
    FROM movement_changes
    UNION ALL
    SELECT 'bill_docs', tenant, family, id, change_id, changed_at,
           deleted, to_json(row(*COLUMNS(* EXCLUDE (change_id, changed_at, deleted))))
    FROM bill_doc_changes
    UNION ALL
    SELECT 'bill_lines', tenant, family, id, change_id, changed_at,
           deleted, to_json(row(*COLUMNS(* EXCLUDE (change_id, changed_at, deleted))))
    FROM bill_line_changes
), stored (table_name, tenant, family, id, content) AS (
    SELECT 'movements', tenant, NULL, id, to_json(row(*COLUMNS(*))) FROM movements
    UNION ALL SELECT 'bill_docs', tenant, family, id, to_json(row(*COLUMNS(*))) FROM bill_docs
    UNION ALL SELECT 'bill_lines', tenant, family, id, to_json(row(*COLUMNS(*))) FROM bill_lines
), deciding AS (
    SELECT *, count(DISTINCT change_id) OVER of_row AS changes FROM changes
    WINDOW of_row AS (PARTITION BY table_name, tenant, family, id)
    QUALIFY row_number() OVER (of_row ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT d.table_name, d.tenant, d.family, d.id, d.changes, d.change_id, CASE
    WHEN s.id IS NULL THEN if(deleted, 'absent', 'inserted')
    WHEN deleted THEN 'deleted'
    WHEN s.content = d.content THEN 'unchanged'
    ELSE 'updated'
END AS outcome
FROM deciding d
LEFT JOIN stored s ON s.table_name = d.table_name AND s.tenant = d.tenant AND s.id = d.id
                  AND s.family IS NOT DISTINCT FROM d.family

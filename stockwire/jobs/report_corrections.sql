-- Reversals and replacements for received movements that were cancelled or whose rows changed.
-- uses: due_rows, current_due_rows, replicated_movements, tenant_settings
WITH corrected AS (
    FROM (
        SELECT tenant, busi_doc_id FROM (FROM due_rows EXCEPT ALL FROM current_due_rows)
        UNION SELECT tenant, busi_doc_id FROM (FROM current_due_rows EXCEPT ALL FROM due_rows)
        UNION (SELECT tenant, id FROM movements WHERE status = 1
               EXCEPT SELECT tenant, id FROM replicated_movements WHERE status = 1)
    )
    SEMI JOIN received_rows USING (tenant, busi_doc_id)
    WHERE tenant IN (SELECT tenant FROM tenant_settings WHERE NOT third_party)
)
SELECT 'replacement' AS action, NULL::BIGINT AS reverses_id, *
FROM current_due_rows SEMI JOIN corrected USING (tenant, busi_doc_id)
UNION ALL BY NAME
SELECT 'reversal' AS action, id AS reverses_id,
       * EXCLUDE (id, received_at) REPLACE (-goods_qty AS goods_qty, -money AS money)
FROM received_rows SEMI JOIN corrected USING (tenant, busi_doc_id)

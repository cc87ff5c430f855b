-- The movement report after all logged changes, as if nothing had been reported yet.
-- uses: replicated_movements
WITH movements AS (
    SELECT * REPLACE (false AS yb_complete_flag) FROM replicated_movements
), bill_docs AS (
    FROM (SELECT DISTINCT ON (tenant, family, id) *
          FROM (FROM main.bill_docs UNION ALL BY NAME FROM bill_doc_changes)
          ORDER BY changed_at DESC NULLS LAST, change_id DESC)
    WHERE deleted IS NOT TRUE
), bill_lines AS (
    FROM (SELECT DISTINCT ON (tenant, family, id) *
          FROM (FROM main.bill_lines UNION ALL BY NAME FROM bill_line_changes)
          ORDER BY changed_at DESC NULLS LAST, change_id DESC)
    WHERE deleted IS NOT TRUE
)
FROM {{movement_report}}

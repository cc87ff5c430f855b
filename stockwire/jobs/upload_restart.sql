-- The movements that an undisturbed upload reports and marks.
-- uses: report_entries
SELECT tenant, movement_id, bill_type, count(*) AS report_rows, true AS marked
FROM report_entries
GROUP BY ALL

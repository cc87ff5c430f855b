-- Each tenant's movements by the first reason why they are not reported.
-- uses: screened_movements, movement_routing, settlement_cleaning, report_entries
SELECT m.tenant,
       CASE WHEN failure IS NOT NULL THEN failure
            WHEN r.flow IS NULL THEN 'no_flow'
            WHEN r.family = 'sale' AND NOT v.valid THEN 'bad_amount'
            WHEN e.movement_id IS NULL THEN 'no_code'
            ELSE 'reported' END AS outcome,
       count(*) AS movements
FROM screened_movements m
LEFT JOIN movement_routing r ON r.tenant = m.tenant AND r.movement_id = m.id
LEFT JOIN settlement_cleaning v ON v.tenant = m.tenant AND v.doc_id = r.doc_id
LEFT JOIN (SELECT DISTINCT tenant, movement_id FROM report_entries) e
  ON e.tenant = m.tenant AND e.movement_id = m.id
GROUP BY ALL

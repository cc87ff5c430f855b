-- Each movement's rows in three uploads, with those of March 2023 reopened after the first.
WITH due AS (
    WITH movements AS (SELECT * REPLACE (false AS yb_complete_flag) FROM main.movements)
    SELECT tenant, movement_id, bill_type, count(*) AS n FROM {{report_entries}} GROUP BY ALL
)
SELECT d.tenant, movement_id, bill_type,
       if(source_entity = 'InitStqtyLst' OR yb_complete_flag IS NOT TRUE, n, 0) AS first_rows,
       if(source_entity = 'InitStqtyLst' OR busi_date BETWEEN '2023-03-01' AND '2023-03-31', n, 0)
           AS second_rows,
       if(source_entity = 'InitStqtyLst', n, 0) AS third_rows, true AS marked
FROM due d JOIN movements m ON m.tenant = d.tenant AND m.id = d.movement_id
WHERE first_rows + second_rows > 0

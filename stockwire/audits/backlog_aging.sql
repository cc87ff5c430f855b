-- Each store's eligible movements by age.
-- uses: screened_movements
SELECT tenant, create_dept_id AS store_id, count(*) AS movements,
       count(*) FILTER (age <= 7) AS within_7, count(*) FILTER (age > 7 AND age <= 30) AS within_30,
       count(*) FILTER (age > 30 AND age <= 90) AS within_90, count(*) FILTER (age > 90) AS older,
       count(*) FILTER (busi_date IS NULL) AS undated, min(busi_date) AS oldest_date
FROM (SELECT *, DATE '2024-01-01' - busi_date AS age FROM screened_movements)
WHERE failure IS NULL AND source_entity IS DISTINCT FROM 'InitStqtyLst'
GROUP BY ALL

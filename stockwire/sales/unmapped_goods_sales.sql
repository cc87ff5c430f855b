-- Goods on insured sales that have no programme code.
-- uses: billed_lines, programme_codes
WITH mapped AS (
    SELECT tenant, goods_id, count(*) FILTER (yb_type_code LIKE 'PROG_A%') AS in_programme
    FROM code_map
    GROUP BY ALL
)
SELECT l.tenant, l.goods_id, goods_name,
       CASE WHEN in_programme IS NULL THEN 'unmapped' WHEN in_programme > 0 THEN 'blank_code'
            ELSE 'other_programme' END AS reason,
       count(*) AS lines, count(DISTINCT doc_id) AS bills,
       coalesce(sum(abs(real_money)), 0) AS money
FROM billed_lines l
ANTI JOIN programme_codes USING (tenant, goods_id)
LEFT JOIN mapped USING (tenant, goods_id)
LEFT JOIN goods g ON g.tenant = l.tenant AND g.id = l.goods_id
WHERE family = 'sale' AND resa_type = 1 AND yb_pay_flag AND l.goods_id IS NOT NULL
GROUP BY ALL

-- Each movement's report row under its smallest programme code.
-- uses: movement_rows
SELECT DISTINCT ON (tenant, busi_doc_id) * EXCLUDE (trace)
FROM movement_rows
WHERE trace.programme LIKE 'PROG_A%'
ORDER BY goods_code

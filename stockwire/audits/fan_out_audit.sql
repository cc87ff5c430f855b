-- The movements with several report rows, and what the further rows add.
-- uses: movement_rows
SELECT tenant, busi_doc_id AS movement_id, bill_type, count(*) AS report_rows,
       count(*) // min(trace.enrollments) AS code_rows, min(trace.enrollments) AS enrollments,
       count(DISTINCT goods_code) AS codes, sum(goods_qty) - min(goods_qty) AS surplus_qty,
       sum(money) - min(money) AS surplus_money
FROM movement_rows
GROUP BY ALL
HAVING count(*) > 1

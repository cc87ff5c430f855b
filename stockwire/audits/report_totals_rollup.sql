-- The movement report's totals at four levels.
-- uses: movement_report
SELECT (3 - grouping(tenant) - grouping(retail_code) - grouping(month))::INTEGER AS level,
       bill_type, tenant, retail_code, month, count(*) AS report_rows,
       count(DISTINCT (tenant, busi_doc_id)) AS movements, sum(goods_qty) AS goods_qty,
       sum(money) AS money
FROM (SELECT *, date_trunc('month', busi_date)::DATE AS month FROM movement_report)
GROUP BY bill_type, ROLLUP (tenant, retail_code, month)

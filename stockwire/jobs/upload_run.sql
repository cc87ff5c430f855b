-- The totals of one upload per tenant and bill type.
-- uses: report_entries, tenant_settings
SELECT tenant, bill_type, cluster, count(*) AS report_rows,
       count(DISTINCT movement_id) AS movements,
       coalesce(sum(goods_qty), 0) AS goods_qty, sum(money) AS money
FROM report_entries JOIN tenant_settings USING (tenant)
GROUP BY ALL

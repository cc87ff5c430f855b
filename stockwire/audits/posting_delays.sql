-- The days from business day to ledger entry, per tenant and month.
WITH months AS (
    SELECT tenant, date_trunc('month', busi_date)::DATE AS month, count(*) AS movements,
           count(*) FILTER (date_trunc('month', created_at) > busi_date) AS after_month_end,
           list_sort(list((created_at::DATE - busi_date)::INTEGER)) AS delays
    FROM movements
    WHERE status = 1 AND busi_date IS NOT NULL AND created_at IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (delays), delays[(movements + 1) // 2] AS median_days,
       delays[(99 * movements + 99) // 100] AS p99_days, delays[-1] AS max_days
FROM months

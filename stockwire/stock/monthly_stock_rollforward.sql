-- Each store's stock of each product, month by month.
-- uses: stock_changes
WITH dated AS (
    SELECT *, date_trunc('month', busi_date) AS booked
    FROM stock_changes WHERE busi_date IS NOT NULL
), months AS (
    SELECT tenant, store_id, goods_id,
           unnest(generate_series(min(booked), max(booked), INTERVAL 1 MONTH))::DATE AS month
    FROM dated
    GROUP BY tenant, store_id, goods_id
)
SELECT tenant, store_id, goods_id, month,
       sum(if(booked < month, received - issued, 0)) AS opening_qty,
       sum(if(booked = month, received, 0)) AS qty_in,
       sum(if(booked = month, issued, 0)) AS qty_out,
       sum(if(booked <= month, received - issued, 0)) AS closing_qty
FROM months JOIN dated USING (tenant, store_id, goods_id)
GROUP BY ALL

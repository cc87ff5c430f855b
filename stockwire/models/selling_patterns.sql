-- Each store's shares of insured bills, returns and bills with several lines.
SELECT tenant, retail_id AS store_id, count(*) AS bills,
       count(*) FILTER (yb_pay_flag) / count(*) AS insured_share,
       count(*) FILTER (resa_type = 2) / count(*) AS return_share,
       count(*) FILTER (lines > 1) / count(*) AS multi_line_share
FROM bill_docs
LEFT JOIN (SELECT tenant, family, doc_id AS id, count(*) AS lines FROM bill_lines GROUP BY ALL)
USING (tenant, family, id)
WHERE family = 'sale' AND resa_type IN (1, 2) AND retail_id IS NOT NULL
GROUP BY ALL

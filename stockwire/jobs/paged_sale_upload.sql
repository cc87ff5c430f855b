-- Each sale row's place and page within its tenant.
-- uses: sale_upload
SELECT tenant,
       row_number() OVER (
           PARTITION BY tenant ORDER BY busi_date NULLS LAST, busi_doc_id, goods_code
       ) AS row_no,
       ceil(row_no / 20000)::INTEGER AS page_no, busi_date, busi_doc_id, goods_code, goods_qty,
       money
FROM sale_upload

-- Each report row's place within its tenant and bill type.
-- uses: movement_report
SELECT tenant, bill_type,
       row_number() OVER (
           PARTITION BY tenant, bill_type ORDER BY busi_date NULLS LAST, busi_doc_id, goods_code
       ) AS row_no,
       busi_date, busi_doc_id, goods_code, goods_name, goods_qty, money
FROM movement_report

-- The rows of both report tables after one upload, with opening stock as bill type 0.
-- uses: opening_stock_upload, movement_report
SELECT tenant, movement_id, 0 AS bill_type, goods_qty, 0 AS money FROM opening_stock_upload
UNION ALL
SELECT tenant, busi_doc_id, bill_type, goods_qty, money FROM movement_report

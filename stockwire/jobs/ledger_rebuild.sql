-- Each rebuilt movement with its line.
-- uses: rebuilt_movements
SELECT tenant, movement_id, line_id, store_id AS create_dept_id, store_id AS retail_id, goods_id,
       come_from, if(come_from = 'Stini', 'InitStqtyLst', '') AS source_entity, source_id,
       1 AS status, true AS retail_flag, NULL::INTEGER AS inout_flag,
       NULL::BOOLEAN AS yb_complete_flag, busi_date, goods_qty
FROM rebuilt_movements

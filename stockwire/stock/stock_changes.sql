-- The movements that change stock, with their inward and outward quantity.
-- uses: movement_quantities
SELECT tenant, create_dept_id AS store_id, goods_id, id, busi_date,
       if(inout_flag = 1, coalesce(goods_qty, 0), 0) AS received,
       if(inout_flag <> 1, coalesce(goods_qty, 0), 0) AS issued
FROM movement_quantities
WHERE status = 1 AND create_dept_id IS NOT NULL AND goods_id IS NOT NULL AND inout_flag IS NOT NULL

-- The movements that pass all eligibility tests.
-- uses: screened_movements
SELECT tenant, id AS movement_id, create_dept_id AS store_id, goods_id, come_from
FROM screened_movements
WHERE failure IS NULL

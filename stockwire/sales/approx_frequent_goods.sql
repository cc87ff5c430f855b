-- The store and product pairs with at least a thousandth of all movements.
SELECT tenant, create_dept_id AS store_id, goods_id, count(*) AS movements,
       sum(count(*)) OVER ()::BIGINT AS total_movements
FROM movements
WHERE create_dept_id IS NOT NULL AND goods_id IS NOT NULL
GROUP BY tenant, create_dept_id, goods_id
QUALIFY count(*) >= total_movements / 1000

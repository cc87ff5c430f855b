-- The insured goods, each with its smallest programme code.
SELECT tenant, goods_id, min(yb_goods_code) AS goods_code
FROM code_map
WHERE yb_type_code LIKE 'PROG_A%' AND yb_goods_code <> ''
GROUP BY ALL

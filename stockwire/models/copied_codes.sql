-- The baseline for suggestions: the commonest code of other goods with the same name and spec.
-- uses: programme_codes
WITH coded AS (
    SELECT g.tenant, g.id, goods_name, goods_spec, c.goods_code AS code
    FROM goods g LEFT JOIN programme_codes c ON c.tenant = g.tenant AND c.goods_id = g.id
)
SELECT tenant, id AS goods_id, code AS known_code, (
    SELECT o.code FROM coded o
    WHERE o.goods_name = g.goods_name AND o.goods_spec = g.goods_spec AND o.code IS NOT NULL
      AND (o.tenant <> g.tenant OR o.id <> g.id)
    GROUP BY o.code
    ORDER BY count(*) DESC, o.code
    LIMIT 1
) AS copied_code
FROM coded g

-- The ordered pairs of goods that share at least three baskets.
-- uses: billed_lines
WITH entries AS (
    SELECT DISTINCT tenant, doc_id, goods_id
    FROM billed_lines
    WHERE family = 'sale' AND resa_type = 1 AND goods_id IS NOT NULL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY tenant, goods_id) AS holding,
           count(DISTINCT doc_id) OVER (PARTITION BY tenant) AS all_baskets
    FROM entries
)
SELECT tenant, a.goods_id, b.goods_id AS other_goods_id, count(*) AS baskets,
       count(*) / min(a.holding) AS confidence,
       count(*) / min(a.holding) / min(b.holding / b.all_baskets) AS lift
FROM counted a JOIN counted b USING (tenant, doc_id)
WHERE a.goods_id <> b.goods_id
GROUP BY ALL
HAVING count(*) >= 3

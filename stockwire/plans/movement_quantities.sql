-- Every movement with the sum of its lines, null without any quantity.
SELECT m.*, (
    SELECT sum(goods_qty) FROM movement_lines l WHERE l.tenant = m.tenant AND l.doc_id = m.id
) AS goods_qty
FROM movements m

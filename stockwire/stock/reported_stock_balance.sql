-- Opening stock plus reported receipts less reported issues, per store and programme code.
-- uses: movement_routing, movement_quantities, programme_codes, programme_only_report
WITH entries AS (
    SELECT m.tenant, shop_code AS retail_code, goods_code, coalesce(goods_qty, 0) AS opening,
           0 AS received, 0 AS issued
    FROM movement_quantities m
    JOIN programme_codes USING (tenant, goods_id)
    JOIN movement_routing r ON r.tenant = m.tenant AND r.movement_id = m.id AND flow = 'opening'
    JOIN stores s ON s.tenant = m.tenant AND s.id = m.create_dept_id
    UNION ALL
    SELECT tenant, retail_code, goods_code, 0, if(bill_type IN (2, 3, 7, 9), goods_qty, 0),
           if(bill_type IN (1, 4, 8, 10), goods_qty, 0)
    FROM programme_only_report
)
SELECT tenant, retail_code, goods_code, sum(opening) AS opening_qty, sum(received) AS qty_in,
       sum(issued) AS qty_out, sum(opening + received - issued) AS balance
FROM entries
GROUP BY ALL

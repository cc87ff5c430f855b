-- Every version of every bill line, with the period in which it held.
WITH states AS (
    SELECT DISTINCT ON (tenant, family, id, changed_at)
           tenant, family, id AS line_id, changed_at AS valid_from,
           if(deleted, NULL, struct_pack(
               doc_id, goods_id, lot_id, goods_qty, unit_price, amount_money, real_money,
               resa_price, pack_qty, pack_name, sk_unit_price, sk_amount_money)) AS state
    FROM (FROM bill_lines UNION ALL BY NAME FROM bill_line_changes)
    ORDER BY change_id DESC
), starts AS (
    FROM states QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY tenant, family, line_id ORDER BY valid_from NULLS FIRST)
)
SELECT tenant, family, line_id, (count(state) OVER in_time)::INTEGER AS version_no, valid_from,
       lead(valid_from) OVER in_time AS valid_to, state.*
FROM starts
WINDOW in_time AS (PARTITION BY tenant, family, line_id ORDER BY valid_from NULLS FIRST)
QUALIFY state IS NOT NULL

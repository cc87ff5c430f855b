-- Each lot with stand-ins for its missing or implausible dates.
WITH judged AS (
    SELECT *, (year(prod_date) BETWEEN 1000 AND 2099) IS NOT TRUE AS prod_replaced,
           (year(invalid_date) BETWEEN 1000 AND 2099) IS NOT TRUE AS invalid_replaced
    FROM lots
)
SELECT tenant, id AS lot_id, lot_no, if(prod_replaced, DATE '2024-01-01', prod_date) AS prod_date,
       if(invalid_replaced, DATE '2099-01-01', invalid_date) AS invalid_date,
       prod_replaced, invalid_replaced
FROM judged

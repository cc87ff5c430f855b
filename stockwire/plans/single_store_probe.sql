-- Each tenant's number of stores with a shop code, and the store if there is just one.
SELECT tenant, count(*) AS stores, count(*) FILTER (shop_code <> '') AS coded_stores,
       coded_stores = 1 AS single_store,
       CASE WHEN single_store THEN min(id) FILTER (shop_code <> '') END AS store_id
FROM stores
GROUP BY tenant

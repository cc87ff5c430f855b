-- The opening movements that third-party tenants' stock history implies.
-- uses: third_party_stores, programme_codes
SELECT h.tenant, 0 AS bill_type, 'Stini' AS come_from, h.id AS source_id, h.dept_id AS store_id,
       h.goods_id, h.busi_date, abs(sum(h.goods_qty)) AS goods_qty
FROM stock_history h
JOIN programme_codes USING (tenant, goods_id)
JOIN code_map USING (tenant, goods_id)
JOIN third_party_stores s ON s.tenant = h.tenant AND s.id = h.dept_id AND s.has_dept
ANTI JOIN goods g ON g.tenant = h.tenant AND g.id = h.goods_id AND g.is_hidden
WHERE h.memo = '期初' AND h.yb_complete_flag IS NOT TRUE AND h.goods_qty IS NOT NULL
GROUP BY ALL

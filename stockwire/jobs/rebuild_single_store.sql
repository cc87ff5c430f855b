-- The movements that single-store third-party tenants' purchases and stock counts imply.
-- uses: back_office_lines, third_party_stores
SELECT tenant, bill_type, come_from, source_id, id AS store_id, goods_id, busi_date, goods_qty
FROM back_office_lines JOIN third_party_stores USING (tenant)
WHERE NOT in_chain

-- The ids of the rebuilt movements and lines.
-- uses: rebuilt_movements
SELECT tenant, movement_id, line_id, bill_type, source_id, store_id, goods_id FROM rebuilt_movements

-- The report rows of goods sent back on purchase bills.
-- uses: movement_rows
SELECT * EXCLUDE (trace) FROM movement_rows WHERE trace.flow IN ('own_return', 'purchase_return')

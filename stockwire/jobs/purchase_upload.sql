-- The report rows of goods received on purchase bills.
-- uses: movement_rows
SELECT * EXCLUDE (trace) FROM movement_rows WHERE trace.flow IN ('own_purchase', 'purchase')

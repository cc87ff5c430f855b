-- The report rows of stock transferred out of stores.
-- uses: movement_rows
SELECT * EXCLUDE (trace) FROM movement_rows WHERE trace.flow = 'transfer_back'

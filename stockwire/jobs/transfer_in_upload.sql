-- The report rows of stock transferred into stores.
-- uses: movement_rows
SELECT * EXCLUDE (trace) FROM movement_rows WHERE trace.flow = 'transfer_in'

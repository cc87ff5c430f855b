-- The report rows of surpluses found in stock counts.
-- uses: movement_rows
SELECT * EXCLUDE (trace) FROM movement_rows WHERE trace.flow = 'overage'

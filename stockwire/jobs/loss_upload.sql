-- The report rows of stock written off as lost.
-- uses: movement_rows
SELECT * EXCLUDE (trace) FROM movement_rows WHERE trace.flow = 'loss'

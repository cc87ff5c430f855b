-- The report rows of goods returned to the depot.
-- uses: movement_rows
SELECT * EXCLUDE (trace) FROM movement_rows WHERE trace.flow = 'dist_return'

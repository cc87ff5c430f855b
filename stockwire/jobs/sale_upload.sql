-- The report rows of retail sales.
-- uses: till_rows
SELECT * FROM till_rows WHERE bill_type = 1

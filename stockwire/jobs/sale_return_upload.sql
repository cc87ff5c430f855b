-- The report rows of customer returns.
-- uses: till_rows
SELECT * FROM till_rows WHERE bill_type = 2

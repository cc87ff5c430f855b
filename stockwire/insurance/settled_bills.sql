-- The sales and returns settled through insurance, with the `sign` that their amounts count with.
SELECT *, if(resa_type = 1, 1, -1) AS sign
FROM bill_docs
WHERE family = 'sale' AND yb_pay_flag AND resa_type IN (1, 2)

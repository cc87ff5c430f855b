-- The movement report as if nothing had been reported yet.
WITH movements AS (SELECT * REPLACE (false AS yb_complete_flag) FROM main.movements)
FROM {{movement_report}}

-- From a table named silver: the gold rows of all months that have a real rate.
WITH inputs AS (SELECT * FROM ${gold_inputs} WHERE rows_in_month = 1 AND NOT is_undefined)
SELECT * EXCLUDE (is_faulty) FROM ${gold_rates}

-- From a table named silver: the gold rows of pairs with 60 faultless months.
WITH inputs AS ${gold_inputs}
SELECT * EXCLUDE (is_faulty)
FROM ${gold_rates}
WINDOW pair AS (PARTITION BY pair_id)
QUALIFY count(*) OVER pair = 60 AND NOT bool_or(is_faulty) OVER pair

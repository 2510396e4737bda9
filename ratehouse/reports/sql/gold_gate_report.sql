WITH silver AS (SELECT * FROM silver_rates)
SELECT pair_id, count(reference_month) AS row_count, count(DISTINCT reference_month) AS month_count,
       count(*) FILTER (is_undefined) AS undefined_rows,
       count(DISTINCT reference_month) FILTER (rows_in_month > 1) AS duplicate_key_count,
       min(reference_month) AS first_month, max(reference_month) AS last_month,
       CASE WHEN row_count = 0 THEN 'empty' WHEN row_count != 60 THEN 'wrong_row_count'
            WHEN undefined_rows > 0 THEN 'null_values'
            WHEN duplicate_key_count > 0 THEN 'duplicate_keys' ELSE 'ok' END AS verdict
FROM series_pairs LEFT JOIN ${gold_inputs} USING (pair_id)
GROUP BY pair_id

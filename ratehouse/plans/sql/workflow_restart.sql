WITH offered AS (
    SELECT *, uploaded_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
              AND (is_last OR overwritten_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00') AS in_run_1
    FROM ${typed_upload_records}
    WHERE is_main AND (in_run_1 OR is_last)
), bronze AS (
    SELECT * FROM offered
    QUALIFY row_number() OVER (PARTITION BY series_name, data ORDER BY in_run_1 DESC) = 1
), states AS (
    SELECT *, in_run_1 AND bool_and(is_valid) OVER (PARTITION BY series_name, in_run_1) AS at_stop,
           at_stop OR bool_and(is_valid) OVER (PARTITION BY series_name) AS at_end
    FROM bronze
)
SELECT series_name, count(*) AS bronze_rows,
       count(*) FILTER (at_stop) AS silver_rows_at_stop,
       count(*) FILTER (at_end) AS silver_rows,
       (sum(value_pct) FILTER (at_end))::DECIMAL(28, 8) AS silver_value_sum
FROM states
GROUP BY ALL

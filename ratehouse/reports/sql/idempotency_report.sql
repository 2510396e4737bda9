WITH keys AS (
    SELECT 'bronze_' || series_name || '_raw' AS table_name, count(*) AS copies
    FROM raw_observations GROUP BY series_name, data, source_file
    UNION ALL
    SELECT 'silver_' || series_name, count(*) FROM silver_rates GROUP BY series_name, reference_date
)
SELECT table_name, sum(copies)::BIGINT AS row_count,
       count(*) FILTER (copies > 1) AS duplicate_key_count, max(copies) = 1 AS passed
FROM keys
GROUP BY ALL

WITH series AS (
    SELECT series_name FROM raw_observations UNION SELECT series_name FROM series_catalog
), bronze AS (
    SELECT *, row_number() OVER (PARTITION BY series_name, reference_date) AS nth
    FROM ${typed_bronze_rows}
)
SELECT series_name, count(data) AS bronze_rows, count(DISTINCT source_file) AS file_count,
       count(data) - count(reference_date) AS bad_dates,
       count(data) - count(value_pct) AS bad_values,
       count(reference_date) FILTER (nth = 2) AS duplicate_key_count,
       CASE WHEN bronze_rows = 0 THEN 'empty' WHEN bad_dates + bad_values > 0 THEN 'null_values'
            WHEN duplicate_key_count > 0 THEN 'duplicate_keys' ELSE 'ok' END AS verdict
FROM series LEFT JOIN bronze USING (series_name)
GROUP BY series_name

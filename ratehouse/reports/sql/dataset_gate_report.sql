WITH cells AS (
    SELECT 'raw_files' AS table_name, [series_name, source_file] AS key, payload IS NULL AS blank
    FROM raw_files
    UNION ALL
    SELECT 'raw_observations', [series_name, data, source_file], valor IS NULL FROM raw_observations
    UNION ALL
    SELECT 'silver_rates', [series_name, reference_date::VARCHAR], value_pct IS NULL
    FROM silver_rates
    UNION ALL
    SELECT 'series_catalog', [series_name], kind IS NULL FROM series_catalog
    UNION ALL
    SELECT 'series_pairs', [interest_series, inflation_series], pair_id IS NULL FROM series_pairs
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY table_name, key) AS nth FROM cells
), names AS (
    SELECT unnest(['raw_files', 'raw_observations', 'silver_rates',
                   'series_catalog', 'series_pairs'])
           AS table_name
)
SELECT table_name, count(nth) AS row_count,
       coalesce(sum(len(key) - list_count(key) + blank::INT), 0)::BIGINT AS null_values,
       count(*) FILTER (nth = 2) AS duplicate_key_count,
       CASE WHEN row_count = 0 THEN 'empty' WHEN null_values > 0 THEN 'null_values'
            WHEN duplicate_key_count > 0 THEN 'duplicate_keys' ELSE 'ok' END AS verdict
FROM names LEFT JOIN numbered USING (table_name)
GROUP BY table_name

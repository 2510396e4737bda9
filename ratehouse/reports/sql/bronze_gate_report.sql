WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY series_name, source_file, ingested_at, data) AS nth
    FROM raw_observations
)
SELECT series_name, source_file, ingested_at, count(*) AS row_count,
       count(*) - count(data) AS null_data, count(*) - count(valor) AS null_valor,
       count(*) FILTER (nth = 2) AS duplicate_key_count,
       CASE WHEN null_data + null_valor > 0 THEN 'null_values'
            WHEN duplicate_key_count > 0 THEN 'duplicate_keys' ELSE 'ok' END AS verdict
FROM numbered
GROUP BY series_name, source_file, ingested_at

-- The true numbers behind the estimates of distinct keys.
WITH dated AS (
    SELECT *, date_trunc('month', ingested_at AT TIME ZONE 'UTC')::DATE AS ingest_month,
           row_number() OVER (PARTITION BY series_name, data ORDER BY ingested_at) = 1 AS is_new
    FROM raw_observations
)
SELECT ingest_month, count(*) AS row_count,
       count(DISTINCT [series_name, data, source_file]) AS bronze_keys,
       count(DISTINCT [series_name, data]) AS observation_keys,
       sum(count(*) FILTER (is_new)) OVER (ORDER BY ingest_month)::BIGINT
           AS observation_keys_to_date
FROM dated
GROUP BY ingest_month

WITH marked AS (
    SELECT *, count(DISTINCT [valor]) OVER (
                  PARTITION BY series_name, data, source_file, ingested_at) > 1 AS in_conflict
    FROM raw_observations
)
SELECT series_name, data, source_file, count(*) AS row_count,
       count(DISTINCT ingested_at) AS delivery_count, count(DISTINCT [valor]) AS value_count,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
       CASE WHEN bool_or(in_conflict) THEN 'conflict' WHEN value_count > 1 THEN 'replaced'
            WHEN delivery_count > 1 THEN 'redelivered' ELSE 'repeated' END AS cause
FROM marked
GROUP BY series_name, data, source_file
HAVING count(*) > 1

SELECT series_name, reference_date,
       first(value_pct ORDER BY ingested_at, source_file, value_pct) AS first_value_pct,
       last(value_pct ORDER BY ingested_at, source_file, value_pct) AS latest_value_pct,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS latest_ingested_at
FROM ${typed_observations}
GROUP BY 1, 2
HAVING 10 * abs(latest_value_pct::DECIMAL(20, 8) - first_value_pct) > abs(first_value_pct)

SELECT series_name, data, source_file, valor, ingested_at,
       CASE WHEN ingested_at < TIMESTAMPTZ '2024-01-01 00:00:00+00' THEN 1 ELSE 2 END AS batch
FROM ${typed_bronze_rows}

SELECT series_name, data, valor, source_file, ingested_at,
       CASE WHEN data IS NULL THEN 'missing'
            WHEN NOT regexp_full_match(data, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN 'malformed'
            WHEN reference_date IS NULL THEN 'impossible' END AS date_fault,
       CASE WHEN valor IS NULL THEN 'missing'
            WHEN NOT regexp_full_match(
                valor,
                '[[:space:]]*[+-]?([0-9]+[.,]?[0-9]*|[.,][0-9]+)([eE][+-]?[0-9]+)?[[:space:]]*'
            ) THEN 'malformed'
            WHEN value_pct IS NULL THEN 'overflow' END AS value_fault
FROM ${typed_raw_rows}
WHERE NOT is_valid

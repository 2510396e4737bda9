SELECT series_name, reference_date, value_pct, source_file, ingested_at AS updated_at,
       count(*) OVER (PARTITION BY series_name, reference_date) AS record_count
FROM ${typed_observations}
QUALIFY row_number() OVER (PARTITION BY series_name, reference_date
                           ORDER BY ingested_at DESC, source_file DESC, value_pct DESC) = 1

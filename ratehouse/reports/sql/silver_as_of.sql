WITH repeated AS (
    SELECT make_date(unnest(range(2021, 2026)), 1, 1) AS as_of_date, * FROM ${typed_observations}
)
SELECT *
FROM repeated
WHERE ingested_at AT TIME ZONE 'UTC' < as_of_date
QUALIFY row_number() OVER (PARTITION BY as_of_date, series_name, reference_date
                           ORDER BY ingested_at DESC, source_file DESC, value_pct DESC) = 1

-- Sound records, typed, with their upload's place among all uploads of its path.
WITH places AS (
    SELECT upload_id,
           source_file = '/raw/' || series_name || '.json' AS is_main,
           row_number() OVER path = 1 AS is_first,
           lead(uploaded_at) OVER path AS overwritten_at
    FROM raw_files
    WINDOW path AS (PARTITION BY series_name, source_file ORDER BY uploaded_at, upload_id)
)
SELECT *, overwritten_at IS NULL AS is_last,
       ${date_of_text} AS reference_date, ${rate_of_text} AS value_pct,
       reference_date IS NOT NULL AND value_pct IS NOT NULL AS is_valid
FROM ${sound_records} JOIN places USING (upload_id)

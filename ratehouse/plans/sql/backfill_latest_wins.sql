WITH good_files AS (
    SELECT * FROM ${typed_upload_records}
    WHERE is_last
    QUALIFY bool_and(is_valid) OVER (PARTITION BY upload_id)
), silver AS (
    SELECT * FROM good_files
    QUALIFY row_number() OVER (PARTITION BY series_name, reference_date
                               ORDER BY uploaded_at DESC, upload_id DESC) = 1
)
SELECT * FROM ${published_gold}

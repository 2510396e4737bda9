-- Silver after a first run over the current main files.
SELECT *
FROM ${typed_upload_records}
WHERE is_main AND is_last
QUALIFY bool_and(is_valid) OVER (PARTITION BY series_name)

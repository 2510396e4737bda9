WITH sizes AS (
    SELECT 'bronze' AS table_name, count(*) AS row_count
    FROM ${typed_upload_records}
    WHERE is_main AND is_last
    UNION ALL SELECT 'silver', count(*) FROM ${main_file_silver}
    UNION ALL SELECT 'gold', count(*) FROM ${workflow_full_run}
)
SELECT 1 AS run_number, *, 0::BIGINT AS duplicate_key_count,
       row_count AS inserted_rows, 0::BIGINT AS matched_rows
FROM sizes
UNION ALL
SELECT 2, *, 0, 0, row_count FROM sizes

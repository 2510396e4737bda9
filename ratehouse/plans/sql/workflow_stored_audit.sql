WITH series AS (
    SELECT series_name AS dataset FROM raw_files WHERE source_file = '/raw/' || series_name || '.json'
    UNION SELECT unnest([interest_series, inflation_series]) FROM series_pairs
), expected AS (
    SELECT unnest(['bronze', 'silver']) AS layer, dataset FROM series
    UNION SELECT 'gold', pair_id::VARCHAR FROM series_pairs
), stored AS (
    SELECT 'bronze' AS layer, series_name AS dataset, count(*) AS row_count
    FROM ${typed_upload_records}
    WHERE is_main AND is_last
    GROUP BY series_name
    UNION ALL SELECT 'silver', series_name, count(*) FROM ${main_file_silver} GROUP BY series_name
    UNION ALL SELECT 'gold', pair_id::VARCHAR, count(*) FROM ${workflow_full_run} GROUP BY pair_id
)
SELECT 'loaded' AS target, layer, dataset, coalesce(row_count, 0) AS row_count,
       0::BIGINT AS duplicate_key_count, if(stored.row_count IS NULL, 'empty', 'ok') AS status
FROM expected LEFT JOIN stored USING (layer, dataset)
UNION ALL
SELECT 'absent', layer, dataset, NULL, NULL, 'missing_table' FROM expected

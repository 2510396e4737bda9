WITH uploads AS (
    SELECT upload_id, series_name, uploaded_at,
           source_file = '/raw/' || series_name || '.json' AS is_main,
           upload_id IN (SELECT upload_id FROM ${sound_records}) AS is_sound
    FROM raw_files
), latest AS (
    SELECT series_name,
           last(upload_id ORDER BY uploaded_at, upload_id) FILTER (is_main) AS main_id,
           last(is_sound ORDER BY uploaded_at, upload_id) FILTER (is_main) AS main_is_sound,
           last(upload_id ORDER BY uploaded_at, upload_id) FILTER (is_sound) AS sound_id
    FROM uploads
    GROUP BY ALL
)
SELECT series_name,
       CASE WHEN kind IS NULL THEN 'unlisted' WHEN main_id IS NULL THEN 'missing'
            WHEN NOT main_is_sound THEN 'unsound' ELSE 'ok' END AS status,
       main_id AS upload_id,
       CASE WHEN status IN ('missing', 'unsound') THEN sound_id END AS fallback_upload_id,
       (SELECT count(*) FROM series_pairs
        WHERE series_name IN (interest_series, inflation_series)) AS pair_count
FROM (SELECT * FROM series_catalog FULL JOIN latest USING (series_name))
WHERE kind IS NOT NULL OR main_id IS NOT NULL

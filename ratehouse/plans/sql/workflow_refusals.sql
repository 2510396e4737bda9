WITH current_files AS (
    SELECT * FROM ${parsed_uploads}
    WHERE source_file = '/raw/' || series_name || '.json'
    QUALIFY row_number() OVER (PARTITION BY series_name
                               ORDER BY uploaded_at DESC, upload_id DESC) = 1
), counts AS (
    SELECT upload_id, count(*) AS items, count(data || valor) AS filled,
           count(DISTINCT data) AS dates
    FROM ${upload_items}
    GROUP BY ALL
), silver AS ${main_file_silver}, inputs AS ${gold_inputs}, verdicts AS (
    SELECT 'bronze' AS layer,
           series_name || ' ' || source_file || ' upload ' || upload_id AS dataset,
           CASE WHEN payload IS NULL THEN 'missing_file'
                WHEN json_kind IS DISTINCT FROM 'ARRAY' THEN 'not_a_json_list'
                WHEN items IS NULL THEN 'empty'
                WHEN filled < items THEN 'null_values'
                WHEN dates < items THEN 'duplicate_keys' END AS rule
    FROM current_files LEFT JOIN counts USING (upload_id)
    UNION ALL
    SELECT DISTINCT 'silver', series_name, 'null_values'
    FROM ${typed_upload_records}
    WHERE is_main AND is_last AND NOT is_valid
    UNION ALL
    SELECT 'gold', 'pair ' || pair_id,
           CASE WHEN count(reference_month) = 0 THEN 'empty'
                WHEN count(reference_month) != 60 THEN 'wrong_row_count'
                WHEN count(real_interest_month_pct) < 60 THEN 'null_values'
                WHEN count(DISTINCT reference_month) < 60 THEN 'duplicate_keys'
                WHEN bool_or(is_faulty) THEN 'null_values' END
    FROM series_pairs LEFT JOIN ${gold_rates} USING (pair_id)
    GROUP BY pair_id
)
SELECT * FROM verdicts WHERE rule IS NOT NULL

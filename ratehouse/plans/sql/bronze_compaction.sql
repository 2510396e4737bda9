WITH files AS (
    SELECT series_name, source_file, count(*) AS row_count, max(ingested_at) AS last_ingested_at,
           bool_and(is_valid) AS all_valid
    FROM ${typed_raw_rows}
    GROUP BY ALL
), supplied AS (
    SELECT series_name, source_file, count(*) AS dates FROM ${latest_records} GROUP BY ALL
)
SELECT series_name, source_file, row_count, coalesce(dates, 0) AS current_dates, last_ingested_at,
       CASE WHEN dates > 0 THEN 'keep' WHEN NOT all_valid THEN 'review' ELSE 'archive' END AS action
FROM files LEFT JOIN supplied USING (series_name, source_file)

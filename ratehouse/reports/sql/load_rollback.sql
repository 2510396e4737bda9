WITH remaining AS (
    SELECT * FROM ${typed_observations}
    WHERE NOT starts_with(source_file, '/raw/backfill_')
    QUALIFY row_number() OVER (PARTITION BY series_name, reference_date
                               ORDER BY ingested_at DESC, source_file DESC, value_pct DESC) = 1
)
SELECT series_name, reference_date,
       CASE WHEN r.value_pct IS NOT NULL THEN 'restore_record'
            WHEN s.value_pct IS NOT NULL THEN 'restore_stored' ELSE 'delete' END AS action,
       l.value_pct AS withdrawn_value_pct, l.source_file AS withdrawn_file,
       coalesce(r.value_pct, s.value_pct) AS restored_value_pct,
       coalesce(r.source_file, s.source_file) AS restored_file
FROM ${latest_records} l
LEFT JOIN remaining r USING (series_name, reference_date)
LEFT JOIN silver_rates s USING (series_name, reference_date)
WHERE starts_with(l.source_file, '/raw/backfill_')

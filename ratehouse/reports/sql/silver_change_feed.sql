SELECT series_name, reference_date,
       CASE WHEN s.value_pct IS NULL THEN 'insert' ELSE 'update' END AS action,
       s.value_pct AS old_value_pct, l.value_pct AS new_value_pct,
       s.source_file AS old_source_file, l.source_file AS new_source_file
FROM ${latest_records} l LEFT JOIN silver_rates s USING (series_name, reference_date)
WHERE s.value_pct IS DISTINCT FROM l.value_pct

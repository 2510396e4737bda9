WITH latest AS ${latest_records}
SELECT series_name, reference_date, value_pct, source_file, ingested_at AS updated_at FROM latest
UNION ALL
SELECT * FROM silver_rates ANTI JOIN latest USING (series_name, reference_date)

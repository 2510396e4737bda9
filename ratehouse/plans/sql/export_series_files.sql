SELECT series_name, year(reference_date)::INT AS reference_year,
       CASE WHEN contains(series_name, '/') OR contains(series_name, chr(0))
                 OR strlen(series_name) > 250
            THEN format('backfill_renamed/{}_{}.json', reference_year, sha256(series_name))
            ELSE format('backfill_{0}_{0}/{1}.json', reference_year, series_name)
       END AS export_file,
       count(*)::INT AS record_count,
       '[' || string_agg(
           '{"data":"' || strftime(reference_date, '%d/%m/%Y')
               || '","valor":"' || value_pct || '"}',
           ',' ORDER BY reference_date) || ']' AS payload
FROM silver_rates
GROUP BY series_name, reference_year

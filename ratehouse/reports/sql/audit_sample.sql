SELECT series_name, reference_date, value_pct, source_file,
       count(*) OVER (PARTITION BY series_name, year(reference_date)) AS stratum_rows,
       stratum_rows / least(stratum_rows, 3) AS weight
FROM silver_rates
QUALIFY row_number() OVER (PARTITION BY series_name, year(reference_date)
                           ORDER BY sha256(series_name || '|' || reference_date)) <= 3

SELECT series_name, date_trunc('month', reference_date)::DATE AS reference_month,
       count(*) AS observation_count, ${rounded_mean}::DECIMAL(18, 8) AS avg_pct,
       min(value_pct) AS min_pct, max(value_pct) AS max_pct,
       last(value_pct ORDER BY reference_date) AS last_pct
FROM silver_rates
GROUP BY 1, 2

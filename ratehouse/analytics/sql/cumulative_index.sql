SELECT series_name, reference_date,
       100 * product(1 + value_pct / 100) OVER (
           PARTITION BY series_name ORDER BY reference_date) AS index_level,
       product(1 + value_pct / 100) OVER (
           PARTITION BY series_name, year(reference_date) ORDER BY reference_date) AS ytd_factor
FROM silver_rates
WHERE value_pct > -100

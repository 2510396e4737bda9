WITH spreads AS (
    SELECT s.series_name, s.reference_date, s.value_pct::DECIMAL(20, 8) - b.value_pct AS value_pct
    FROM silver_rates s
    JOIN series_catalog USING (series_name)
    JOIN silver_rates b ON b.reference_date = s.reference_date AND b.series_name = 'policy_rate'
    WHERE kind = 'interest' AND s.series_name != 'policy_rate'
)
SELECT series_name, date_trunc('month', reference_date)::DATE AS reference_month,
       count(*)::INT AS day_count, ${rounded_mean}::DECIMAL(19, 8) AS avg_spread_pct,
       min(value_pct)::DECIMAL(19, 8) AS min_spread_pct,
       max(value_pct)::DECIMAL(19, 8) AS max_spread_pct,
       (count(*) FILTER (value_pct < 0))::INT AS days_below
FROM spreads
GROUP BY 1, 2

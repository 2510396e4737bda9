WITH spans AS (
    SELECT series_name, min(reference_date) AS first_date, max(reference_date) AS last_date
    FROM silver_rates JOIN series_catalog USING (series_name)
    WHERE kind = 'interest'
    GROUP BY ALL
), due AS (
    SELECT series_name, business_date
    FROM spans JOIN business_days ON business_date BETWEEN first_date AND last_date
)
SELECT due.series_name, business_date, value_pct, reference_date AS observed_date,
       (count(*) FILTER (business_date > reference_date) OVER (
           PARTITION BY due.series_name, reference_date ORDER BY business_date))::INT AS stale_days
FROM due
ASOF JOIN silver_rates s ON s.series_name = due.series_name AND reference_date <= business_date

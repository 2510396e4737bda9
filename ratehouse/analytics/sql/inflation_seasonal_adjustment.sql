WITH used AS (
    SELECT series_name, reference_date, value_pct, month(reference_date) AS month
    FROM silver_rates JOIN series_catalog USING (series_name)
    WHERE kind = 'inflation' AND value_pct > -100
), complete AS (
    SELECT * FROM used
    WINDOW in_year AS (PARTITION BY series_name, year(reference_date))
    QUALIFY count(*) OVER in_year = 12 AND count(DISTINCT month) OVER in_year = 12
), differences AS (
    -- The difference of two means is the mean of all differences.
    SELECT series_name, a.month, a.value_pct::DECIMAL(20, 8) - b.value_pct AS value_pct
    FROM complete a JOIN complete b USING (series_name)
), seasons AS (
    SELECT series_name, month, ${rounded_mean}::DECIMAL(20, 8) AS seasonal_pct
    FROM differences GROUP BY 1, 2 HAVING count(*) >= 3 * 36
)
SELECT series_name, reference_date, value_pct, seasonal_pct,
       (value_pct - seasonal_pct)::DECIMAL(20, 8) AS adjusted_pct
FROM used JOIN seasons USING (series_name, month)

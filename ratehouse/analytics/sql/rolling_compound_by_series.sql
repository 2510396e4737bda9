WITH factors AS (
    SELECT *, CASE WHEN value_pct > -100 THEN 1 + value_pct / 100 END AS factor,
           CASE kind WHEN 'interest' THEN 251 WHEN 'inflation' THEN 11 END AS reach
    FROM silver_rates JOIN series_catalog USING (series_name)
    WHERE reach IS NOT NULL
)
SELECT series_name, reference_date, (count(*) OVER past)::INT AS window_rows,
       product(factor) OVER past AS growth_factor
FROM factors
WINDOW past AS (PARTITION BY series_name ORDER BY reference_date ROWS reach PRECEDING)

WITH medians AS (
    SELECT series_name, list(value_pct ORDER BY value_pct)[(count(*) + 1) // 2] AS median_pct
    FROM silver_rates GROUP BY ALL HAVING count(*) >= 12
), distances AS (
    SELECT *, abs(value_pct::DECIMAL(20, 8) - median_pct)::DECIMAL(19, 8) AS distance
    FROM silver_rates JOIN medians USING (series_name)
), spreads AS (
    SELECT series_name, list(distance ORDER BY distance)[(count(*) + 1) // 2] AS mad_pct
    FROM distances GROUP BY ALL
)
SELECT series_name, reference_date, value_pct, median_pct, mad_pct
FROM distances JOIN spreads USING (series_name)
WHERE mad_pct > 0 AND distance > 10 * mad_pct

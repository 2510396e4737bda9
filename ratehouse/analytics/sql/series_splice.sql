-- Walking back from the current series never enters a loop.
WITH RECURSIVE chains AS (
    SELECT series_name AS current_series, series_name, 0 AS hops
    FROM series_catalog
    WHERE replaced_by IS NULL OR replaced_by NOT IN (SELECT series_name FROM series_catalog)
    UNION ALL
    SELECT current_series, older.series_name, hops + 1
    FROM chains JOIN series_catalog older ON older.replaced_by = chains.series_name
)
SELECT current_series, reference_date, value_pct, series_name AS source_series, hops
FROM chains JOIN silver_rates USING (series_name)
WHERE current_series IN (SELECT current_series FROM chains WHERE hops > 0)
QUALIFY row_number() OVER (PARTITION BY current_series, reference_date
                           ORDER BY hops, series_name) = 1

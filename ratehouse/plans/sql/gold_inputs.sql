-- From a table named silver: one row per pair and inflation value in a month with interest values.
-- Rates are whole numbers of 1e-8 percent, because DuckDB divides decimals as doubles.
WITH units AS (
    SELECT series_name, date_trunc('month', reference_date)::DATE AS reference_month,
           (value_pct::DECIMAL(38, 8) * 100000000)::HUGEINT AS unit
    FROM silver
), means AS (
    SELECT series_name, reference_month,
           sign(sum(unit)) * ((2 * abs(sum(unit)) + count(*)) // (2 * count(*))) AS mean
    FROM units
    GROUP BY ALL
), interest AS MATERIALIZED (
    -- Joined first, or DuckDB may match all series with each other by month alone.
    SELECT pair_id, inflation_series AS series_name, reference_month, mean
    FROM series_pairs JOIN means ON means.series_name = interest_series
)
SELECT pair_id, reference_month, mean, unit AS inflation,
       count(*) OVER (PARTITION BY pair_id, reference_month) AS rows_in_month,
       unit = -10000000000 AS is_undefined
FROM interest JOIN units USING (series_name, reference_month)

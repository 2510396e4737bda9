WITH marked AS (
    SELECT *, lag(value_pct) OVER series AS before, lead(value_pct) OVER series IS NULL AS is_last,
           row_number() OVER series - row_number() OVER (
               PARTITION BY series_name, value_pct ORDER BY reference_date) AS run
    FROM silver_rates
    WINDOW series AS (PARTITION BY series_name ORDER BY reference_date)
)
SELECT series_name, min(reference_date) AS start_date, max(reference_date) AS end_date,
       count(*)::INT AS row_count, value_pct,
       (value_pct::DECIMAL(20, 8) - first(before ORDER BY reference_date))::DECIMAL(19, 8)
           AS step_pct,
       bool_or(is_last) AS is_current
FROM marked
GROUP BY series_name, value_pct, run
HAVING count(*) >= 5

WITH marked AS (
    SELECT *, reference_month = max(reference_month) OVER (PARTITION BY pair_id) AS is_latest,
           reference_month - to_months((row_number() OVER (
               PARTITION BY pair_id, is_negative ORDER BY reference_month))::INT) AS spell
    FROM ${real_months}
)
SELECT pair_id, min(reference_month) AS start_month, max(reference_month) AS end_month,
       count(*)::INT AS month_count, product(real_factor) AS real_factor,
       bool_or(is_latest) AS ongoing
FROM marked
WHERE is_negative
GROUP BY pair_id, spell

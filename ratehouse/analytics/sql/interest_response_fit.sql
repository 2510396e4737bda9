WITH months AS ${usable_months}, points AS (
    SELECT pair_id, a.rounded_mean AS y, sum(b.total) AS x
    FROM series_pairs
    JOIN months a ON a.series_name = interest_series
    JOIN months b ON b.series_name = inflation_series AND b.days = 1
    WHERE date_diff('month', b.reference_month, a.reference_month) BETWEEN 1 AND 12
    GROUP BY pair_id, a.reference_month, y
    HAVING count(*) = 12
)
SELECT pair_id, count(*)::INT AS point_count, regr_slope(y, x) AS slope,
       regr_intercept(y, x) AS intercept, regr_r2(y, x) AS r_squared
FROM points
GROUP BY pair_id
HAVING count(*) >= 12 AND count(DISTINCT x) > 1 AND count(DISTINCT y) > 1

WITH months AS ${usable_months}
SELECT pair_id, date_diff('month', b.reference_month, a.reference_month)::INT AS lag_months,
       count(*)::INT AS month_count,
       CASE WHEN count(DISTINCT a.rounded_mean) > 1 AND count(DISTINCT b.total) > 1
            THEN corr(a.rounded_mean, b.total) END AS correlation
FROM series_pairs
JOIN months a ON a.series_name = interest_series
JOIN months b ON b.series_name = inflation_series AND b.days = 1
WHERE lag_months BETWEEN 0 AND 12
GROUP BY 1, 2
HAVING count(*) >= 12

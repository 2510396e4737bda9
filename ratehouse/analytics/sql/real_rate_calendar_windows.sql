WITH months AS ${real_months},
     ends AS (SELECT pair_id, reference_month, unnest([3, 6, 12, 36]) AS window_months FROM months)
SELECT e.pair_id, e.reference_month, window_months, count(*)::INT AS months_present,
       CASE WHEN count(*) = window_months THEN product(real_factor) END AS growth_factor,
       pow(growth_factor, 12 / window_months) AS annualized_factor
FROM ends e
JOIN months m ON m.pair_id = e.pair_id
 AND date_diff('month', m.reference_month, e.reference_month) BETWEEN 0 AND window_months - 1
GROUP BY 1, 2, 3

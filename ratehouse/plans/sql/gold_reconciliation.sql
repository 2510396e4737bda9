WITH sides AS (
    SELECT *, list((reference_month, real_interest_month_pct)) OVER (
                  PARTITION BY is_due, pair_id ORDER BY reference_month
                  ROWS BETWEEN 11 PRECEDING AND 1 PRECEDING) AS earlier
    FROM (SELECT *, false AS is_due FROM ${workflow_full_run}
          UNION ALL
          SELECT *, true FROM ${gold_load})
)
SELECT pair_id, reference_month,
       CASE WHEN s.is_due IS NULL THEN 'missing'
            WHEN d.is_due IS NULL THEN 'unsupported'
            WHEN s.interest_avg_month_pct != d.interest_avg_month_pct
                 OR s.inflation_month_pct != d.inflation_month_pct THEN 'stale_month'
            WHEN s.earlier IS DISTINCT FROM d.earlier THEN 'stale_window'
            ELSE 'current' END AS status,
       s.interest_avg_month_pct != d.interest_avg_month_pct AS interest_changed,
       s.inflation_month_pct != d.inflation_month_pct AS inflation_changed,
       s.real_interest_month_pct AS stored_real_pct,
       d.real_interest_month_pct AS due_real_pct
FROM (FROM sides WHERE NOT is_due) AS s
FULL JOIN (FROM sides WHERE is_due) AS d USING (pair_id, reference_month)

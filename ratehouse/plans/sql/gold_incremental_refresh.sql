WITH late AS (
    SELECT * FROM ${latest_records} WHERE ingested_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
), silver AS (
    SELECT * FROM late
    UNION ALL
    SELECT * FROM silver_rates ANTI JOIN late USING (series_name, reference_date)
), windows AS (
    SELECT *, list((reference_month, interest_avg_month_pct, inflation_month_pct)) OVER (
                  PARTITION BY is_new, pair_id ORDER BY reference_month ROWS 11 PRECEDING) AS months
    FROM (SELECT *, true AS is_new FROM ${defined_gold}
          UNION ALL
          SELECT *, false FROM ${real_interest_monthly})
)
SELECT n.* EXCLUDE (is_new, months),
       CASE WHEN o.months IS NULL THEN 'insert' ELSE 'update' END AS action
FROM (SELECT * FROM windows WHERE is_new) n
LEFT JOIN (SELECT * FROM windows WHERE NOT is_new) o USING (pair_id, reference_month)
WHERE n.months IS DISTINCT FROM o.months

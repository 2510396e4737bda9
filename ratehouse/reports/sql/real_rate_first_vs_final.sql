WITH dates AS (
    SELECT series_name, reference_date,
           first(value_pct ORDER BY ingested_at, source_file, value_pct) AS first_pct,
           last(value_pct ORDER BY ingested_at, source_file, value_pct) AS final_pct
    FROM ${typed_observations}
    WHERE value_pct > -100
    GROUP BY ALL
), months AS (
    SELECT series_name, date_trunc('month', reference_date)::DATE AS reference_month,
           count(*) AS dates, avg(first_pct) AS first_mean, avg(final_pct) AS final_mean,
           count(*) FILTER (first_pct != final_pct) AS revised
    FROM dates
    GROUP BY ALL
)
SELECT pair_id, a.reference_month,
       ((1 + a.first_mean / 100) / (1 + b.first_mean / 100) - 1) * 100 AS first_real_pct,
       ((1 + a.final_mean / 100) / (1 + b.final_mean / 100) - 1) * 100 AS final_real_pct,
       a.revised::INT AS revised_days, b.revised > 0 AS inflation_revised
FROM series_pairs
JOIN months a ON a.series_name = interest_series
JOIN months b ON b.series_name = inflation_series AND b.reference_month = a.reference_month
WHERE b.dates = 1

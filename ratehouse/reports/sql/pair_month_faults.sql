WITH months AS (
    SELECT series_name, date_trunc('month', reference_date)::DATE AS month, count(*) AS total,
           count(business_date) AS on_business_days
    FROM silver_rates LEFT JOIN business_days ON business_date = reference_date
    GROUP BY ALL
), examined AS (
    SELECT *, (DATE '2020-01-01' + to_months(unnest(range(60))::INT))::DATE AS reference_month
    FROM series_pairs
    UNION
    SELECT p.*, a.month
    FROM series_pairs p
    JOIN months a ON a.series_name = interest_series
    JOIN months b ON b.series_name = inflation_series AND b.month = a.month
), counted AS (
    SELECT pair_id, reference_month, coalesce(a.total, 0)::INT AS interest_rows,
           coalesce(b.total, 0)::INT AS inflation_rows,
           ((SELECT count(*) FROM business_days
             WHERE date_trunc('month', business_date) = reference_month)
            - coalesce(a.on_business_days, 0))::INT AS missing_days
    FROM examined
    LEFT JOIN months a ON a.series_name = interest_series AND a.month = reference_month
    LEFT JOIN months b ON b.series_name = inflation_series AND b.month = reference_month
)
SELECT pair_id, reference_month,
       CASE WHEN year(reference_month) NOT BETWEEN 2020 AND 2024 THEN 'outside_period'
            WHEN interest_rows = 0 AND inflation_rows = 0 THEN 'both_missing'
            WHEN interest_rows = 0 THEN 'interest_missing'
            WHEN inflation_rows = 0 THEN 'inflation_missing'
            WHEN inflation_rows > 1 THEN 'inflation_repeated'
            WHEN missing_days > 0 THEN 'interest_incomplete' END AS fault,
       interest_rows, inflation_rows, missing_days
FROM counted
WHERE fault IS NOT NULL

WITH labelled AS (
    SELECT *, unnest([year(reference_month) || '-Q' || quarter(reference_month),
                      year(reference_month)::VARCHAR, 'all']) AS period
    FROM ${real_months}
)
SELECT pair_id, period, count(*)::INT AS month_count,
       product(interest_factor) AS interest_factor, product(inflation_factor) AS inflation_factor,
       product(interest_factor) / product(inflation_factor) AS real_factor,
       (count(*) FILTER (is_negative))::INT AS negative_months
FROM labelled
GROUP BY ALL

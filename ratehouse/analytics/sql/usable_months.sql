-- Each series' months, from the values above -100.
SELECT series_name, date_trunc('month', reference_date)::DATE AS reference_month, count(*) AS days,
       sum(value_pct) AS total, avg(value_pct) AS mean, ${rounded_mean} AS rounded_mean,
       product(1 + value_pct / 100) AS growth
FROM silver_rates
WHERE value_pct > -100
GROUP BY 1, 2

WITH held AS MATERIALIZED (
    SELECT * FROM holdings JOIN series_pairs USING (pair_id) WHERE principal IS NOT NULL
), dated AS (
    SELECT *, (DATE '2020-02-01' + to_months(unnest(range(60))::INT))::DATE AS valuation_date
    FROM held
), earned AS (
    SELECT holding_id, last_day(reference_date) + 1 AS valuation_date,
           product(product(1 + value_pct / 100)) OVER (
               PARTITION BY holding_id ORDER BY last_day(reference_date)) AS factor
    FROM held
    JOIN silver_rates ON series_name = interest_series AND reference_date >= start_date
    WHERE value_pct > -100
    GROUP BY holding_id, last_day(reference_date)
)
SELECT pair_id, d.valuation_date, count(*) AS holding_count,
       sum(principal)::DECIMAL(28, 2) AS principal_total,
       sum(principal * coalesce(factor, 1)) AS accrued_total
FROM dated d
ASOF LEFT JOIN earned e ON e.holding_id = d.holding_id AND e.valuation_date <= d.valuation_date
WHERE start_date < d.valuation_date AND (end_date IS NULL OR end_date > d.valuation_date)
GROUP BY ALL

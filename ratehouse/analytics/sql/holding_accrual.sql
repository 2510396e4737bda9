WITH periods AS (
    SELECT holding_id, start_date, coalesce(end_date, DATE '2025-01-01') AS until,
           unnest([interest_series, inflation_series]) AS name, unnest([true, false]) AS is_interest
    FROM holdings JOIN series_pairs USING (pair_id)
    WHERE start_date <= until
), factors AS (
    SELECT holding_id,
           coalesce(product(1 + value_pct / 100) FILTER (is_interest), 1) AS interest_factor,
           coalesce(product(1 + value_pct / 100) FILTER (NOT is_interest), 1) AS inflation_factor
    FROM periods
    LEFT JOIN (SELECT * FROM silver_rates WHERE value_pct > -100)
      ON series_name = name AND reference_date >= start_date AND reference_date < until
    GROUP BY ALL
)
SELECT holding_id, interest_factor, inflation_factor, principal * interest_factor AS nominal_value,
       nominal_value / inflation_factor AS real_value
FROM holdings LEFT JOIN factors USING (holding_id)

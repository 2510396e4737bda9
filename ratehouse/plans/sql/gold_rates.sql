-- From a table named inputs: the real rate, rounded to 13, 12, 10 and 8 places, and its
-- accumulation.
WITH divided AS (
    SELECT *, (mean - inflation) * 1000000000000000 AS above,
           nullif(10000000000 + inflation, 0) AS below,
           (2 * abs(above) + abs(below)) // (2 * abs(below)) AS to_13,
           sign(above) * sign(below) * ((((to_13 + 5) // 10 + 50) // 100 + 50) // 100) AS to_8,
           CASE WHEN abs(to_8) < 1000000000000000000 THEN to_8 END AS rate,
           (10000000000 + rate + 5) // 10 AS factor
    FROM inputs
), windowed AS (
    SELECT *, list(factor::HUGEINT) FILTER (factor > 0) OVER (
                  PARTITION BY pair_id ORDER BY reference_month ROWS 11 PRECEDING) AS factors
    FROM divided
), multiplied AS (
    -- The product is carried as its first 21 digits and a power of ten.
    SELECT *, list_reduce(
                  list_transform(factors, lambda f: {digits: f, power: -9::BIGINT}),
                  lambda p, f: {
                      digits: left((p.digits * f.digits)::VARCHAR, 21)::HUGEINT,
                      power: p.power - 9 + greatest(len((p.digits * f.digits)::VARCHAR) - 21, 0)
                  }) AS growth
    FROM windowed
), accumulated AS (
    SELECT *, CASE WHEN len(growth.digits::VARCHAR) + growth.power < -15 THEN '0'
                   ELSE growth.digits || 'e' || (growth.power + 2) END AS total
    FROM multiplied
)
SELECT pair_id, reference_month,
       (mean::DECIMAL(28, 0) * 0.00000001)::DECIMAL(18, 8) AS interest_avg_month_pct,
       (inflation::DECIMAL(28, 0) * 0.00000001)::DECIMAL(18, 8) AS inflation_month_pct,
       (rate::DECIMAL(28, 0) * 0.00000001)::DECIMAL(18, 8) AS real_interest_month_pct,
       try_cast(try_cast(total AS DECIMAL(37, 12)) - 100 AS DECIMAL(18, 8))
           AS real_interest_accumulated_12m_pct,
       rate IS NULL OR rows_in_month > 1
           OR total IS NOT NULL AND real_interest_accumulated_12m_pct IS NULL AS is_faulty
FROM accumulated

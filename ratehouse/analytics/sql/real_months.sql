-- Each pair's months with interest values and exactly one inflation value.
SELECT pair_id, inflation_series, a.reference_month, a.days, a.growth,
       b.total::DECIMAL(18, 8) AS inflation, a.total < b.total * a.days::TINYINT AS is_negative,
       1 + a.mean / 100 AS interest_factor, b.growth AS inflation_factor,
       interest_factor / inflation_factor AS real_factor
FROM series_pairs
JOIN ${usable_months} a ON a.series_name = interest_series
JOIN ${usable_months} b
  ON b.series_name = inflation_series AND b.reference_month = a.reference_month
WHERE b.days = 1

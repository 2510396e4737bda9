SELECT coalesce(market, 'unknown') AS market, reference_month,
       (row_number() OVER (PARTITION BY coalesce(market, 'unknown'), reference_month
                           ORDER BY round(growth_factor, 9) DESC, pair_id))::INT AS place,
       pair_id, growth_factor
FROM ${real_rate_calendar_windows}
JOIN series_pairs USING (pair_id)
LEFT JOIN series_catalog ON series_name = inflation_series
WHERE window_months = 12 AND months_present = 12
QUALIFY place <= 5

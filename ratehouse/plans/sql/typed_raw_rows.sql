SELECT *, ${date_of_text} AS reference_date, ${rate_of_text} AS value_pct,
       reference_date IS NOT NULL AND value_pct IS NOT NULL AS is_valid
FROM raw_observations

SELECT pair_id, reference_month, days::INT AS interest_days,
       (growth - 1) * 100 AS nominal_month_pct,
       inflation AS inflation_month_pct,
       (growth / inflation_factor - 1) * 100 AS real_compounded_pct,
       (real_factor - 1) * 100 AS real_from_mean_pct
FROM ${real_months}

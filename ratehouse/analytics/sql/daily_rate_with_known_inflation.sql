WITH daily AS (
    SELECT pair_id, inflation_series, reference_date, value_pct AS interest_pct
    FROM series_pairs JOIN silver_rates ON series_name = interest_series
), known AS (
    SELECT inflation_series, d.reference_date,
           max({'day': r.reference_date, 'since': ingested_at,
                'file': source_file, 'pct': value_pct})
               AS figure
    FROM (SELECT DISTINCT inflation_series, reference_date FROM daily) d
    JOIN ${typed_observations} r ON series_name = inflation_series
     AND r.reference_date <= d.reference_date AND ingested_at AT TIME ZONE 'UTC' < d.reference_date
    GROUP BY ALL
)
SELECT pair_id, reference_date, interest_pct, figure.day AS inflation_date,
       figure.pct AS inflation_pct, figure.since AS known_since
FROM daily LEFT JOIN known USING (inflation_series, reference_date)

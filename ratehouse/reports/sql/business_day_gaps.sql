WITH days AS (
    SELECT business_date, row_number() OVER (ORDER BY business_date) AS place FROM business_days
), starts AS (
    SELECT series_name, coalesce(min(reference_date), '-infinity') AS first_date
    FROM series_catalog LEFT JOIN silver_rates USING (series_name)
    WHERE kind = 'interest'
    GROUP BY ALL
), missing AS (
    SELECT series_name, business_date,
           place - row_number() OVER (PARTITION BY series_name ORDER BY place) AS gap
    FROM starts JOIN days ON business_date >= first_date
    ANTI JOIN silver_rates s
      ON s.series_name = starts.series_name AND reference_date = business_date
)
SELECT series_name, min(business_date) AS gap_start, max(business_date) AS gap_end,
       count(*)::INT AS missing_days,
       gap_end = (SELECT max(business_date) FROM business_days) AS still_open
FROM missing
GROUP BY series_name, gap

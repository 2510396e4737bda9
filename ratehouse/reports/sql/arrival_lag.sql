WITH arrivals AS (
    SELECT series_name, reference_date, min(ingested_at) AS arrival,
           ((arrival AT TIME ZONE 'UTC')::DATE - reference_date)::INT AS days,
           arrival > min(arrival) OVER (PARTITION BY series_name ORDER BY reference_date
                                        ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS is_late
    FROM ${typed_observations}
    GROUP BY series_name, reference_date
)
SELECT series_name, count(*) AS date_count,
       list(days ORDER BY days)[(count(*) + 1) // 2] AS median_lag_days,
       list(days ORDER BY days)[(95 * count(*) + 99) // 100] AS p95_lag_days,
       max(days) AS max_lag_days, count(*) FILTER (is_late) AS out_of_order_dates,
       max(reference_date) AS latest_date
FROM arrivals
GROUP BY series_name

SELECT (ingested_at AT TIME ZONE 'UTC')::DATE AS ingest_date, coalesce(market, 'unknown') AS market,
       count(*) AS row_count, count(*) FILTER (data IS NULL OR valor IS NULL) AS null_rows,
       count(data || valor) FILTER (NOT is_valid) AS malformed_rows,
       count(*) FILTER (is_valid AND (ingested_at AT TIME ZONE 'UTC')::DATE - reference_date > 90)
           AS backdated_rows,
       100 * (null_rows + malformed_rows) > row_count AS alert
FROM ${typed_raw_rows} LEFT JOIN series_catalog USING (series_name)
GROUP BY 1, 2

WITH raw AS (
    SELECT series_name, count(*) AS total, count(*) FILTER (NOT is_valid) AS invalid
    FROM ${typed_raw_rows}
    GROUP BY ALL
), dates AS (
    SELECT series_name, l.value_pct AS latest, s.value_pct AS kept
    FROM ${latest_records} l FULL JOIN silver_rates s USING (series_name, reference_date)
)
SELECT series_name, coalesce(max(total), 0) AS raw_rows, coalesce(max(invalid), 0) AS invalid_rows,
       raw_rows - invalid_rows - count(latest) AS superseded_rows,
       count(*) FILTER (latest = kept) AS matching_rows,
       count(*) FILTER (latest != kept) AS differing_rows,
       count(latest) FILTER (kept IS NULL) AS missing_in_silver,
       count(kept) FILTER (latest IS NULL) AS only_in_silver,
       count(kept) AS silver_rows
FROM raw FULL JOIN dates USING (series_name)
GROUP BY series_name

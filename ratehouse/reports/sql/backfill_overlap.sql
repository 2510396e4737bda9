WITH marked AS (
    SELECT *, count(DISTINCT source_file) OVER observation > 1 AS is_shared,
           count(DISTINCT value_pct) OVER observation > 1 AS differs
    FROM ${typed_observations}
    WINDOW observation AS (PARTITION BY series_name, reference_date)
), files AS (
    SELECT series_name, source_file, min(reference_date) AS first_date,
           max(reference_date) AS last_date, count(DISTINCT reference_date) AS date_count,
           count(DISTINCT reference_date) FILTER (is_shared) AS shared_dates,
           count(DISTINCT reference_date) FILTER (is_shared AND differs) AS conflicting_dates
    FROM marked
    GROUP BY ALL
)
SELECT series_name, source_file, first_date, last_date, date_count,
       (SELECT count(*) FROM files o
        WHERE o.series_name = f.series_name AND o.source_file != f.source_file
          AND o.first_date <= f.last_date AND f.first_date <= o.last_date) AS overlapping_files,
       shared_dates, conflicting_dates
FROM files f

WITH runs(run_number, cutoff) AS (
    VALUES (1, TIMESTAMPTZ '2023-01-01 00:00:00+00'), (2, TIMESTAMPTZ '2025-01-01 00:00:00+00'),
           (3, TIMESTAMPTZ 'infinity')
), offered AS MATERIALIZED (
    SELECT run_number, series_name, data, reference_date, value_pct, is_valid
    FROM ${typed_upload_records} JOIN runs
      ON is_main AND uploaded_at < cutoff AND (is_last OR overwritten_at >= cutoff)
), inserted AS (
    SELECT * RENAME (run_number AS first_run) FROM offered
    QUALIFY row_number() OVER (PARTITION BY series_name, data ORDER BY run_number) = 1
), bronze AS MATERIALIZED (
    -- The table after each run. A row is in silver if its series was wholly valid in any run since.
    SELECT *,
           bool_or(is_offered) OVER (PARTITION BY series_name, data ORDER BY run_number) AS is_typed
    FROM (SELECT *, bool_and(is_valid) OVER (PARTITION BY run_number, series_name) AS is_offered
          FROM inserted JOIN runs ON first_run <= run_number)
), gold AS MATERIALIZED (
    (WITH silver AS (FROM bronze WHERE is_typed AND run_number = 1)
     SELECT 1 AS offered_in, pair_id, reference_month FROM ${published_gold})
    UNION ALL
    (WITH silver AS (FROM bronze WHERE is_typed AND run_number = 2)
     SELECT 2, pair_id, reference_month FROM ${published_gold})
    UNION ALL
    (WITH silver AS (FROM bronze WHERE is_typed AND run_number = 3)
     SELECT 3, pair_id, reference_month FROM ${published_gold})
), counts AS (
    SELECT run_number,
           (SELECT count(*) FROM offered o WHERE o.run_number = r.run_number) AS to_bronze,
           (SELECT count(*) FROM bronze b
            WHERE b.run_number = r.run_number AND is_offered) AS typed,
           (SELECT count(*) FROM gold WHERE offered_in = r.run_number) AS built
    FROM runs r
), offers AS (
    SELECT *, CASE WHEN to_bronze > 0 THEN typed END AS to_silver,
           CASE WHEN to_silver > 0 THEN built END AS to_gold
    FROM counts
), loads AS (
    SELECT run_number, 'bronze' AS task, to_bronze AS offered_rows,
           (SELECT count(*) FROM bronze b WHERE b.run_number = r.run_number) AS stored_rows
    FROM offers r
    UNION ALL
    SELECT run_number, 'silver', to_silver,
           (SELECT count(*) FROM bronze b WHERE b.run_number = r.run_number AND is_typed)
    FROM offers r
    UNION ALL
    SELECT run_number, 'gold', to_gold,
           (SELECT count(DISTINCT (pair_id, reference_month))
            FROM gold JOIN offers o ON o.run_number = offered_in
            WHERE offered_in <= r.run_number AND o.to_gold > 0)
    FROM offers r
)
SELECT run_number, task,
       CASE WHEN offered_rows IS NULL THEN 'skipped' WHEN offered_rows = 0 THEN 'failed'
            ELSE 'succeeded' END AS status,
       offered_rows, stored_rows
FROM loads
UNION ALL
SELECT run_number, 'audit', if(to_gold > 0, 'succeeded', 'skipped'), NULL, NULL FROM offers

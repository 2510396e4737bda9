WITH offered AS (
    SELECT * FROM ${typed_upload_records} WHERE is_main AND (is_first OR is_last)
), bronze AS (
    SELECT *, max(valor) FILTER (is_last) OVER (PARTITION BY series_name, data) AS last_valor
    FROM offered
    QUALIFY row_number() OVER (PARTITION BY series_name, data ORDER BY is_first DESC) = 1
)
SELECT series_name, reference_date, value_pct,
       CASE WHEN is_first THEN 1 ELSE 2 END AS added_in_run,
       nullif(last_valor, valor) AS ignored_valor
FROM bronze
QUALIFY bool_and(is_valid) OVER (PARTITION BY series_name)
     OR is_first AND bool_and(is_valid) OVER (PARTITION BY series_name, is_first)

WITH closed AS (
    SELECT * FROM holdings JOIN series_pairs USING (pair_id)
    WHERE principal IS NOT NULL AND start_date < end_date
), histories AS (
    SELECT series_name, reference_date,
           list({'arrived': epoch_us(ingested_at), 'value': value_pct}
                ORDER BY ingested_at, source_file, value_pct) AS history
    FROM ${typed_observations}
    WHERE value_pct > -100
    GROUP BY ALL
), dates AS (
    SELECT holding_id, history[-1].value AS latest,
           [r.value FOR r IN history IF r.arrived < epoch_us(end_date::TIMESTAMP)][-1] AS known
    FROM closed JOIN histories
      ON series_name = interest_series AND reference_date >= start_date AND reference_date < end_date
)
SELECT holding_id, account_id,
       principal * coalesce(product((100 + known) / 100), 1) AS paid_value,
       principal * coalesce(product((100 + latest) / 100), 1) AS due_value,
       (count(latest) - count(known))::INT AS late_dates,
       (count(*) FILTER (known != latest))::INT AS revised_dates
FROM closed LEFT JOIN dates USING (holding_id)
GROUP BY holding_id, account_id, principal

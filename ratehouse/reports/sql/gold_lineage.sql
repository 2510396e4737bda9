WITH sides AS (
    SELECT pair_id, unnest(['interest', 'inflation']) AS side,
           unnest([interest_series, inflation_series]) AS series_name
    FROM series_pairs
), supplied AS (
    SELECT pair_id, side, source_file, date_trunc('month', reference_date)::DATE AS month,
           count(*) AS observations
    FROM sides JOIN silver_rates USING (series_name)
    GROUP BY 1, 2, 3, 4
    QUALIFY count(DISTINCT side) OVER (PARTITION BY pair_id, month) = 2
), direct AS (
    SELECT *, dense_rank() OVER (PARTITION BY pair_id ORDER BY month) AS place FROM supplied
), months AS (
    SELECT DISTINCT pair_id, month, place FROM direct
)
SELECT d.pair_id, side, source_file,
       (sum(observations) FILTER (m.place = d.place))::BIGINT AS observation_count,
       count(DISTINCT d.month) AS direct_months, count(DISTINCT m.month) AS affected_months,
       min(m.month) AS first_month, max(m.month) AS last_month
FROM direct d JOIN months m ON m.pair_id = d.pair_id AND m.place - d.place BETWEEN 0 AND 11
GROUP BY ALL

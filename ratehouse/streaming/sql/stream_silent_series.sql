WITH times AS (SELECT DISTINCT series_name, ingested_at FROM raw_observations)
SELECT series_name, ingested_at AS silent_from,
       lead(ingested_at) OVER (PARTITION BY series_name ORDER BY ingested_at) AS resumed_at
FROM times
QUALIFY epoch_us(coalesce(resumed_at, max(ingested_at) OVER ())) - epoch_us(ingested_at)
        > 70 * 86400000000

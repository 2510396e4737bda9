WITH RECURSIVE years AS (
    SELECT series_name, list((reference_date, value_pct) ORDER BY reference_date) AS content
    FROM silver_rates
    GROUP BY series_name, year(reference_date)
    HAVING count(*) >= 12 AND count(DISTINCT value_pct) > 1
), links AS (
    SELECT DISTINCT a.series_name, b.series_name AS other
    FROM years a JOIN years b ON a.content = b.content AND a.series_name != b.series_name
), reached AS (
    SELECT * FROM links
    UNION
    SELECT reached.series_name, links.other
    FROM reached JOIN links ON links.series_name = reached.other
)
SELECT series_name, min(other) AS group_name, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE links.series_name = reached.series_name) AS linked_series
FROM reached
GROUP BY series_name

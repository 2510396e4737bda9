WITH levels AS (
    SELECT pair_id, reference_month, product(growth / inflation_factor) OVER (
               PARTITION BY pair_id ORDER BY reference_month) AS real_level
    FROM ${real_months}
), peaks AS (
    SELECT *, greatest(1, max(real_level) OVER (
               PARTITION BY pair_id ORDER BY reference_month)) AS peak_level,
           real_level / peak_level AS share_of_peak
    FROM levels
)
SELECT *, min(share_of_peak) OVER (PARTITION BY pair_id ORDER BY reference_month) AS worst_share
FROM peaks

WITH silver AS (SELECT * FROM silver_rates)
SELECT * FROM ${published_gold}

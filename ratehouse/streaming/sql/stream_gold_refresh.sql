SELECT * FROM ${real_interest_monthly}

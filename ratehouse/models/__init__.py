"""Statistical models and estimators. Fitting is distributed; only parameters are returned to the driver."""

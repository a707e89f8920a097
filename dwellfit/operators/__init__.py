"""DataFrame operators for any table with a key, predictors and a numeric label."""

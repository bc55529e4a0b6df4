"""Statistical models over the mart. Spark aggregates the rows; only coefficients are held on the driver."""

"""Statistical models of hourly volumes, fitted in Spark. Only aggregates and coefficients are collected."""

"""Win-probability models with Spark MLlib: the model table, splits, fits,
calibration, tuning, persistence and scoring."""

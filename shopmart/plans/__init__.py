"""Read-only reports. Each takes a SparkSession and the shop data location and returns a DataFrame."""

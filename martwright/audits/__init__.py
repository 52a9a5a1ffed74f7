"""Data quality reports. Each takes a SparkSession and the feed directory."""

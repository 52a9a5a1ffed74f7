"""Analytics reports on valid records. Each takes a SparkSession and the feed directory."""

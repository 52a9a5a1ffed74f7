"""The five source feeds and their two input formats: Parquet change logs and landed CSV files."""

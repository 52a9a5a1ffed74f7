"""An incremental retail warehouse on Spark: from raw feeds to a star schema, marts and models."""

__version__ = "0.1.0"

"""Card-fraud analytics on Spark: streaming ingest, a bronze/silver/gold lake, monitoring and models."""

__version__ = "0.1.0"

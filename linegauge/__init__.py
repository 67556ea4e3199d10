"""Production-line analytics on Spark: cleaning, a star-schema warehouse, anomaly detection, data quality and KPIs."""

__version__ = "0.1.0"

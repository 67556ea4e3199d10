"""Sources and sinks: CSV files, the Parquet warehouse, saved models and relational databases."""

"""Data sources and sinks: export files, Parquet datasets and the table store."""

"""Data sources and sinks: JSON folders, Parquet datasets and committed tables."""

"""Data sources and sinks: feeds, Parquet snapshots, stored tables and the warehouse."""

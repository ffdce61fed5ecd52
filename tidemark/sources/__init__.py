"""Sources and sinks: CSV landing files, Parquet tables, raw tables and shared folders."""

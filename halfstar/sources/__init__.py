"""Sources and sinks: raw text files, Parquet tables and the shared scratch directory."""

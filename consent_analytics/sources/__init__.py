"""Sources and sinks: JSON lines, zip archives, catalog tables, Parquet reports."""

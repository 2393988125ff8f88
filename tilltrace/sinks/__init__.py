"""Output sinks: versioned Parquet tables, scratch storage and the event receiver."""

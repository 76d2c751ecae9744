"""The raw layer: declared schemas, readers and the two ingestion paths."""

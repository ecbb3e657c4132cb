"""Invoice ingestion and buyer counts."""

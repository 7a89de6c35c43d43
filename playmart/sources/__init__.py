"""Raw JSON ingestion and table storage."""

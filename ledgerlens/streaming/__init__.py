"""Live transaction feed: message parsing, ingestion and streaming views."""

"""Data ingestion and storage: the match log, raw match files and persisted tables."""

"""Data ingestion: CSV parsing and loading, validation and deduplication."""

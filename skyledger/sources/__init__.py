"""Data ingestion: fetch from the provider, land the responses and parse documents into records."""

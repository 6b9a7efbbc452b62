"""Ingestion jobs: load extracts into the raw zone, read them back and monitor deliveries."""

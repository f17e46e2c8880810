"""Ingestion of paginated API data into the raw tables."""

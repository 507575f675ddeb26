"""Restartable streaming forms of the ingest, topic and publishing jobs."""

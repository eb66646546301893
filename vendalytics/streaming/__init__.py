"""Structured Streaming ingestion of the main export as files arrive."""

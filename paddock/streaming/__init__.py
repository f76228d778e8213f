"""Structured Streaming forms of ingest, staging, crawl rates and alerts."""

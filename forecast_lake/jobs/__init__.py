"""Batch jobs that write data: fetch, ingest, compact, migrate and export."""

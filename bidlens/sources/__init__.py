"""Schemas, readers, snapshots and file ingestion."""

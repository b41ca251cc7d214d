"""Batch upserts into stored tables and incremental refresh of derived results."""

"""Batch jobs that write to a store: loads, backfills and the audited refresh."""

"""Batch jobs that write to a warehouse: loads, merges, upserts and extracts."""

"""Batch jobs that write tables: the report tables, CSV export, quarantine tables."""

"""Readers and writers for tables, CSV exports, upsert tables and the run log."""

"""Scans and sinks: typed readers and idempotent writers for the stored tables."""

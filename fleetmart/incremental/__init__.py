"""Incremental table updates that avoid a full rebuild. Every step is idempotent."""

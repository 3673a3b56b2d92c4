"""Maintenance jobs for existing tables: compaction, erasure, and replay of quarantined rows."""

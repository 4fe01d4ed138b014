"""Batch maintenance jobs for stored data: merges, retention and compaction."""

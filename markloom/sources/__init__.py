"""Scans and sinks: shards, exclusion lists, file trees, snapshots."""

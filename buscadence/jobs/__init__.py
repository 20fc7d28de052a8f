"""Batch stages. Each reads and writes files, so it can be scheduled and rerun independently."""

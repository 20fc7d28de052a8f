"""Readers and writers for timetable feeds, corridor lists, fleet snapshots and stored tables."""

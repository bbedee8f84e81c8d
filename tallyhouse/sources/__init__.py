"""Data sources and sinks: raw feeds, stored tables and scratch directories."""

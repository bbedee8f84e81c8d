"""Data quality: declarative table tests, table-driven rules and raw feed monitors."""

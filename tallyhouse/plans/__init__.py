"""Update plans for stored tables: full rebuilds, daily incremental loads and repairs."""

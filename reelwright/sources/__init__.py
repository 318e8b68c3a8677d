"""Data sources and sinks: raw files, source tables, warehouses and databases."""

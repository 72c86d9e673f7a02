"""Readers and writers: raw snapshot records, CSV files, warehouse tables, lookups."""

"""Readers and writers: landed order pages, catalog tabs, staged CSV files and
warehouse tables."""

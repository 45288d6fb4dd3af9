"""End-to-end jobs: the catalog load, the order backfill and the daily load."""

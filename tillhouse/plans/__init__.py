"""Jobs that load, clean and publish tables, either in full or incrementally."""

"""Data sources: archive tables, directories of downloaded pages and previously saved files."""

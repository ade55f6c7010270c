"""Data sources and sinks: landing folders, the store, databases and JSON files."""

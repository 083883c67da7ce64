"""Data sources and sinks: the landing folder, stored tables and extracts."""

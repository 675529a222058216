"""Data sources and sinks: tables, message channels, files and the fact-check service."""

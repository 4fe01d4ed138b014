"""Data sources and sinks: input datasets, logs, keyed tables, the archive and external connectors."""

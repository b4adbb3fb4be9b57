"""Data sources and sinks: the web API, raw responses, tables and databases."""

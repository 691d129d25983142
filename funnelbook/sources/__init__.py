"""Data sources and sinks: declared inputs, stored tables, views and the shared working directory."""

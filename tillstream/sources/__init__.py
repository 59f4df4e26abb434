"""Data sources and sinks: topics, tables and scratch folders."""

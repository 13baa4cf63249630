"""Readers and writers for input tables, fetched pages, the warehouse and SQL databases."""

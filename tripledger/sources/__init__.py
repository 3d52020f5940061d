"""Readers and writers for the source API, data lake layers, tables, a database and CSV."""

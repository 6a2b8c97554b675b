"""Readers and writers for feeds, downloads, documents, CSV files, stored tables and the warehouse."""

"""Readers and writers for raw tables, landed files, file formats and published tables."""

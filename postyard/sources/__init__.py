"""Readers and writers for logs, archives, tables and databases."""

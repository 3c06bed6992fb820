"""Readers and writers for raw feeds, delivered files, fact directories and warehouses."""

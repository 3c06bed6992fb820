"""Batch jobs that load deliveries into the data lake, fact tables and warehouse."""

"""Readers and writers for record files, stored tables and job outputs."""

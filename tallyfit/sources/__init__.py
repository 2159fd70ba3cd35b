"""Readers and writers for files, stored tables and the shared working directory."""

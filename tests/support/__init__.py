"""Shared test helpers: assertions, test tables and single-machine reference implementations."""

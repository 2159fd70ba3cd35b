"""Reusable transformations for any DataFrame that has the required columns."""

"""Fitting, comparing, tuning and explaining linear models."""

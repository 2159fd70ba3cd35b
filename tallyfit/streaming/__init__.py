"""Restartable streaming jobs that incrementally update stored results as new files arrive."""

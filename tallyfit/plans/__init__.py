"""End-to-end jobs, one module per dataset.

Each job takes a SparkSession and paths, and returns its result as a DataFrame. ``data_dir`` is a
directory of Parquet tables named ``<table>.parquet``; ``output`` is the directory where a job
writes its tables, models and reports.
"""

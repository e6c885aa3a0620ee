"""Runnable jobs and reports over a warehouse folder of sample tables.

Each function takes a SparkSession and the folder holding the tables
(``<base_dir>/<table>.parquet``) and returns a DataFrame.
"""

"""Predefined jobs and reports for a shop's customer data.

Each takes a SparkSession and the directory of the shop's Parquet tables, and returns a DataFrame.
Jobs that write data use a new workspace in the shared directory and return the persisted results.
The input tables are never modified.
"""

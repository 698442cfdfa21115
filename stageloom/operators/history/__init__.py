"""Operators to load, rebuild, query and maintain SCD Type 2 history tables."""

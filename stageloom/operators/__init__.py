"""Reusable DataFrame transformations for any table with the required columns."""

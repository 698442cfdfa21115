"""Readers and writers for landing files, staged CSV, tables and the catalog."""

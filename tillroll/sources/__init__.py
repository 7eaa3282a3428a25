"""Readers and writers for landing folders, CSV files and data lake tables."""

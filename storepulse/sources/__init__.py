"""Readers for the store tables and the landed CSV files."""

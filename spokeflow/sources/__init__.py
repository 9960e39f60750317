"""Readers for delivered data: feed tables, landing lines and CSV files."""

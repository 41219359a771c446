"""Readers for Parquet tables, databases, SQL files and directories of CSV files."""

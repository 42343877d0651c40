"""Readers for landed exports, raw Parquet tables and relational databases."""

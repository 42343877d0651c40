"""Idempotent writers for exports, Parquet tables and databases. Retrying an interrupted write never duplicates rows."""

"""Readers for RDF files, JSON backups and the Parquet tables in a data directory."""

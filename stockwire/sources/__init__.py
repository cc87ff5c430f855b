"""Readers for the tenants' tables: Parquet folders, the registry file and databases."""

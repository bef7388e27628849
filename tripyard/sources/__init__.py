"""Readers for datasets, monthly files, CSV, Parquet with schema drift, endpoints and databases."""

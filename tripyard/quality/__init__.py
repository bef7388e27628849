"""Data quality: declarative checks, schema enforcement, freshness and audits of the raw trips."""

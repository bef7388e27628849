"""Sinks for catalog tables, files and relational databases, plus incremental load strategies."""

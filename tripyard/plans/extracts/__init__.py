"""Incremental loads of recurring, overlapping extracts into landing, staging and a daily report."""

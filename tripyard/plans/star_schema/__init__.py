"""The trip star schema: staging, a deduplicated fact table, two dimensions and monthly revenue."""

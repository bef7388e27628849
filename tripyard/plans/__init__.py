"""Multi-step pipelines: the star schema build and incremental loads from recurring extracts."""

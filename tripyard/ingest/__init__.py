"""Jobs that ingest data from files and API endpoints into raw tables."""

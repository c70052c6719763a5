"""Jobs composed from the operators: ingest, rebuild and the daily refresh."""

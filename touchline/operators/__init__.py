"""DataFrame operators: feeds, upsert, staging, marts, reports and quality checks."""

"""Plans of the two jobs (bronze ingest, silver load) and the versioned table store."""

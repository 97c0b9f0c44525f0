"""Input schemas and readers, saved-table storage and raw-file ingest."""

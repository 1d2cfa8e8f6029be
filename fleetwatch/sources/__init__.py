"""Reading and writing tables: declared-schema reads, the versioned store,
probe ingestion, configuration flattening and TSV export/import."""

"""Table I/O: declared schemas, CSV, file ingestion and versioned outputs."""

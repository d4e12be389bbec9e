"""End-to-end jobs: ingestion, the unified table, the merged document and table maintenance."""

"""Data quality checks for responses and stored batches: validity, change detection, completeness and freshness."""

"""Movie catalogue pipeline: feed ingestion, bronze, silver and gold layers, marts and reports."""

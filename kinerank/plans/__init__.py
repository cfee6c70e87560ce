"""End-to-end pipelines built from the operators: analysis, batch processing and persisted tables."""

"""PDF charts. Spark aggregates and groups the data; each task renders the pages for its groups."""

"""DataFrame transformations that each process the whole cohort at once."""

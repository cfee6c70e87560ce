"""Column expressions for file name labels, numbers, vectors and CSV text."""

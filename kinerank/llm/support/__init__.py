"""Shared utilities for corpus operators: word splitting, hashing, batching and shuffles."""

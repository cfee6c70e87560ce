"""Structured Streaming jobs that update tables incrementally as trials arrive.

Trials can arrive months after they were recorded and must still count, so no job uses a watermark.
"""

"""Data sources and sinks: Parquet tables, folder trees and tables with upsert support."""

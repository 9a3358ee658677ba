"""Readers and writers for Parquet snapshots, published versions, raw feeds and model files."""

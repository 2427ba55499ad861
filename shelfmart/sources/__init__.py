"""Readers and writers: JSON feed files, staged Parquet, warehouse tables."""

"""Readers: Parquet tables, feed responses, CSV drop lines and the live feed."""

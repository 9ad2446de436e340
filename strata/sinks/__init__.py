"""Writers: Parquet tables, partitioned layouts and counted writes."""

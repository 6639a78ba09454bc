"""Storage access for the landing directory, the lake's Parquet tables and shared scratch space."""

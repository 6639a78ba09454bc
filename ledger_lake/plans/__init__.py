"""The daily job and its three stages: ingest, cleanse and load."""

"""Point-in-time views built from staging, the only layer that retains every record version."""

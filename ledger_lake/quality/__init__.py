"""Data quality audits for the source feeds and the cleansing step."""

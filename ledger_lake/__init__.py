"""A PySpark retail-banking lakehouse that builds a star schema and reports from daily CSV feeds."""

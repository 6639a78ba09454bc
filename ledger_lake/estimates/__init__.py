"""Approximate aggregates from mergeable sketches, whose size does not grow with the data."""

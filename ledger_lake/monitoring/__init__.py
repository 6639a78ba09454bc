"""Transaction monitoring for unusual amounts, patterns and flows between accounts."""

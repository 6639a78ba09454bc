"""PII protection: pseudonymized copies, key rotation, erasure and re-identification risk."""

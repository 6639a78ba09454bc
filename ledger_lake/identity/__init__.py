"""Identity resolution: group customer ids by person, using the plaintext names in staging."""

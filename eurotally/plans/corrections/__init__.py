"""The 'corrections' queries and their SQL definitions."""

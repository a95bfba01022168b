"""The 'uploads' queries and their SQL definitions."""

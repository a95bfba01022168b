"""The 'rates' queries and their SQL definitions."""

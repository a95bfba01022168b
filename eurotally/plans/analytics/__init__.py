"""The 'analytics' queries and their SQL definitions."""

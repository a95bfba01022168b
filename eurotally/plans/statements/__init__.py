"""The 'statements' queries and their SQL definitions."""

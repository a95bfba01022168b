"""The 'audits' queries and their SQL definitions."""

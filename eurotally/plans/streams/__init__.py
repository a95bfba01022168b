"""The 'streams' queries and their SQL definitions."""

"""The 'positions' queries and their SQL definitions."""

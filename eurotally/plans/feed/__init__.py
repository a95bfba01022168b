"""The 'feed' queries and their SQL definitions."""

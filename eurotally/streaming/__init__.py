"""Streaming queries that incrementally update stored results.

Late rows are always accepted and duplicates are counted once, so no watermarks are used. Results are
independent of arrival order, micro-batch boundaries and restarts. Restarting a query with the same
output folder resumes it.
"""

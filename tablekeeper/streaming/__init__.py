"""Structured Streaming versions of the jobs, reading files from landing folders.

Each ``start_*`` function returns the running query. Results are independent of arrival order, batch size and restarts.
"""

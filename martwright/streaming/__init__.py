"""Structured Streaming jobs that incrementally update stored tables from exports and feeds.

Lines may be redelivered or arrive arbitrarily late and must still count exactly once, so these jobs
do not use watermarks. Results are independent of arrival order, batch boundaries and restarts.
"""

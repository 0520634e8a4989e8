"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Late rows are never dropped, and results are independent of restarts and micro-batch boundaries.
"""

"""Structured Streaming jobs that incrementally update tables as new files arrive.

None of the jobs sets a watermark: data can arrive months late and must not be dropped.
"""

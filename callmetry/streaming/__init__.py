"""Structured Streaming jobs that incrementally update tables as files land in a directory.

Calls may arrive weeks late and out of order, so no job uses a watermark to drop late data.
"""

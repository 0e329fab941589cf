"""Incrementally apply corrections and new batches to stored tables, without a full rebuild."""

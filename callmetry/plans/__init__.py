"""Schedulable end-to-end jobs for loading, reconciliation, analysis and dashboard refresh."""

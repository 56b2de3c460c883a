"""Data quality tests, audits and profiling for the source feeds and loaded tables."""

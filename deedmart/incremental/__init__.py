"""Incremental loads that merge updates into existing tables without a full reload."""

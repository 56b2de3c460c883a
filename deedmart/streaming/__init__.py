"""Structured Streaming jobs that process incoming responses and updates.

Updates can arrive arbitrarily late and must not be dropped, so no job uses a watermark. State is kept on
disk, in the RocksDB state store or in committed tables. Results are independent of micro-batch boundaries,
arrival order and restarts.
"""

"""Incremental batch loads into stored tables. Each is safe to interrupt at any point and rerun."""

"""Structured Streaming consumers with checkpoint recovery and exactly-once semantics."""

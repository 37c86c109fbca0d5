"""Structured Streaming jobs over landing folders of quote and loan files.

Every job keeps its progress in a checkpoint folder, so it can be stopped and
restarted at any point: processed files are never read again, and sinks are
either exactly-once file sinks or idempotent merges keyed by the data.
"""

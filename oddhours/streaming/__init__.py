"""Structured Streaming jobs that incrementally update stored tables.

Each job checkpoints alongside its output and can be restarted without losing or double-counting
rows. None uses a watermark: logs arrive weeks late and with clock skew, and late events must not be
dropped. State is therefore either small (one row per day or user) or kept in stored tables.
"""

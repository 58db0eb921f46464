"""Structured Streaming jobs over file sources.

Each job stores its ``table`` and ``checkpoint`` in its own output directory. When restarted with the
same directory, it resumes without losing or duplicating rows. Late data is never dropped.
"""

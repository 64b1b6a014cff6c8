"""Streaming jobs that update tables incrementally.

Rows can arrive days late and must still be processed, so no watermarks are set.
"""

"""Incremental versions of the measures, fed by Structured Streaming."""

__all__ = [
]

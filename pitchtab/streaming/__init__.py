"""Incremental and streaming runs of the roster and stats jobs."""

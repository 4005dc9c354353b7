"""Batch job entry points that combine sources, operators and sinks."""

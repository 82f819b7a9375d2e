"""Compositions of sources, operators and sinks into whole jobs."""

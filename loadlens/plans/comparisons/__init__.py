"""Comparisons across runs, hardware and engines."""

"""Log analysis jobs."""

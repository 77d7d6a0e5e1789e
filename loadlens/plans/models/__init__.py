"""Models trained on historical runs."""

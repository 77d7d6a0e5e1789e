"""Export each run's metrics and logs to files."""

"""Time series for each run's dashboard charts."""

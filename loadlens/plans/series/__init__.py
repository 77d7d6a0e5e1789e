"""Account-wide views of metric series."""

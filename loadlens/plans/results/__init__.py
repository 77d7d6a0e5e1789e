"""Jobs that analyse the results of individual runs."""

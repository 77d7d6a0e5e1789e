"""Column expressions shared by batch and streaming jobs, using only built-in Spark functions."""

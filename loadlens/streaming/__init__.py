"""Structured Streaming jobs.

By default, each job processes all available input, stops, and returns the current result. With a
``trigger`` such as ``"30 seconds"``, it polls for new files until its query, which is named after
its output table, is stopped. Static tables are reloaded for every micro-batch, and the output can
be read as Parquet while the job runs.

When restarted with the same ``output_dir``, a job resumes from its checkpoint without losing or
duplicating rows. Extra keyword arguments, such as ``maxFilesPerTrigger``, are passed to the file
source. Neither these options nor the file arrival order affect the result.
"""

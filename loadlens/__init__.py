"""Export, chart and analyse the telemetry of cache load tests with Spark.

``loadlens.jobs`` lists the built-in jobs. They are composed from ``sources`` (readers and
sinks), ``operators`` (DataFrame transformations) and ``functions`` (Column expressions).
"""

__version__ = "0.1.0"

"""flowkit: table and stream jobs for city-mobility and retail data, on Spark's DataFrame and SQL API.

Subpackages: ``sources`` (readers, writers, catalog, JDBC, message logs),
``functions`` (column expressions), ``operators`` (reusable DataFrame
operations, the versioned table), ``streaming`` (stream sources, sinks,
windows, runner) and ``plans`` (the jobs).
"""

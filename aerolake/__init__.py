"""aerolake: flight-operations analytics as Spark DataFrame jobs.

Subpackages: ``sources`` (landed tables, CSV deliveries, catalog, JDBC),
``functions`` (column expressions and small numeric helpers), ``operators``
(DataFrame → DataFrame building blocks), ``plans`` (jobs over a base folder)
and ``streaming`` (Structured Streaming jobs).
"""

"""Nimbus: a Spark-native warehouse for daily weather observations.

Delivered CSV files are staged, conformed into a star schema, aggregated into a
daily summary and served to reports, with every stage recorded in an append-only
run log. All work is expressed with DataFrame and Spark SQL built-ins; Python runs
inside tasks only where a built-in cannot express the rule (Unicode normal forms,
small per-group numeric kernels).

Package layout:

* ``sources``   - readers and writers: parquet tables, delivered CSV text, JSON, JDBC
* ``functions`` - column expressions: cleaning rules, measures, display formats
* ``operators`` - reusable DataFrame operators: version pick, day runs, size-checked joins
* ``plans``     - the queries of the warehouse, as DataFrame -> DataFrame functions
* ``streaming`` - Structured Streaming jobs that keep tables current
* ``jobs``      - entry points taking ``(spark, source_dir)``
"""

__all__ = ["__version__"]

__version__ = "0.1.0"

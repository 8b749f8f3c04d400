"""starloom: load messy retail sources into a checked star schema and report on it, on Spark.

The library is a set of composable DataFrame functions:

* ``starloom.functions``  - Column -> Column cleaning and business expressions.
* ``starloom.operators``  - DataFrame -> DataFrame building blocks (null handling,
  key checks and repairs, duplicate audits, ranking, type conformance).
* ``starloom.sources``    - readers and writers (Parquet, CSV, JSON, JDBC, REST fetch
  logs, document tables) and the warehouse commit log.
* ``starloom.plans``      - the load jobs, the star build and the reports.
* ``starloom.streaming``  - continuous ingestion and running totals.
* ``starloom.jobs``       - one entry point per job, taking ``(spark, source_dir)``.
"""

__version__ = "0.1.0"

"""tablelens: exploring, profiling and summarising large tables with PySpark.

Subpackages:

- ``operators``: DataFrame-to-DataFrame operators (aggregation, statistics, windows, ordering,
  sampling, quality checks, text and log summaries, user map-reduce, SQL).
- ``sources``: file readers and sinks, ingest jobs with quarantine, idempotent batch merge.
- ``functions``: column expressions shared by the operators (missing values, labels, log parsing).
- ``plans``: ready-made jobs over the retail, sensor, access-log and run-log tables.
- ``streaming``: Structured Streaming jobs that keep tables up to date.

Run a job from the command line with ``python -m tablelens JOB DATA_DIR``.
"""

__version__ = "0.1.0"

"""storepulse: online-store analytics as Spark DataFrame jobs.

The package turns an activity log, sales transactions, a product catalog and the
raw lines of landed CSV files into engagement, conversion, time-of-day and
revenue reports.  Every analysis is a function from DataFrames to a DataFrame,
so Catalyst sees one declarative plan and picks the physical strategy.

Layout:
  functions/  column expressions (parsing, normalising, ratios, report text)
  operators/  reusable table steps (top-k, per-group top-n, latest row per key,
              keyed merges into partitioned tables)
  sources/    readers for the store tables and for landed CSV text
  sinks/      text, keyed-JSON and CSV report writers, and the part-file reader
  plans/      the analyses and batch jobs, each with a ``run_*(spark, root)``
  streaming/  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"

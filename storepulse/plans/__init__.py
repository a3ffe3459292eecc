"""The analyses and batch jobs.

Each analysis is a function of DataFrames.  Next to it, ``run_<name>(spark,
root)`` reads the store tables under ``root`` and returns the result, and
``<NAME>_SQL`` states the same result in SQL over the tables (as views named
after them), used by the tests as an independent check.
"""

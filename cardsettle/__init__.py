"""cardsettle: daily settlement of smartcard payments with the merchants who own the terminals.

The package is built on Spark DataFrames. ``sources`` reads the input tables and the
append-only settlement store, ``functions`` holds column expressions (fixed-width text,
dates, assertions), ``operators`` holds pure DataFrame-to-DataFrame steps, ``plans`` holds
the jobs that write (daily settlement, backfill, exports, fee billing) and the named
queries, and ``streaming`` holds the Structured Streaming ingest and alert jobs.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"

"""loglens: log analytics on Spark DataFrames.

Parses web access logs, application logs and location feeds from landed line
tables, and builds traffic reports, cleaned logs, dwell-time reports, data
quality counters and incremental/streaming versions of them.  Every operator
is a ``DataFrame -> DataFrame`` function built from native Spark expressions.
"""

__version__ = "0.1.0"

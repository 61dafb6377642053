"""tidepool: event-stream analytics on Spark SQL and Structured Streaming.

Every operator is a plain ``DataFrame -> DataFrame`` function built from Spark's
own expressions, so the same logic serves batch tables and streams and Catalyst
can prune, push down and plan it.  See README.md for the list of jobs.
"""

__version__ = "0.1.0"

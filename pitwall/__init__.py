"""pitwall: motor-racing timing analytics on Apache Spark.

The package ingests a season of timing datasets (sessions, drivers, tyre stints,
running positions, laps, pit visits, weather, race control, gaps and car
locations) from the timing API's CSV responses into typed tables, and computes
race results and session analytics as lazy DataFrame plans.

Layout:
    functions   column expressions: lenient casts, ISO-8601 instants, gap text
    operators   reusable relational building blocks (top-1 per key, as-of join,
                neighbour differences) written to survive skewed keys
    sources     readers for stored tables and for raw API responses
    sinks       writers: path, partitioned, catalog table, CSV export
    plans       the analytics and race-result queries, one function per query
    streaming   Structured Streaming jobs with checkpointed progress
    jobs        (spark, root) entry points that read the stored tables
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python functions that run inside Spark tasks (the CSV body parser, the HTTP
# fetch) are shipped by value, so executors need no installed copy of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming", "jobs"]

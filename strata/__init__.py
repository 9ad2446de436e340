"""strata: refine vehicle telemetry through bronze, silver and gold tables on Spark.

The package is a set of column-parameterized DataFrame operators (cleaning,
integrity scans, reports, deduplication, profiling and sketches), the sources
and sinks that move data between storage and those operators, the layer jobs
that chain them into bronze -> silver -> gold runs, and Structured Streaming
versions of the same jobs. Every operator is a plain ``DataFrame -> DataFrame``
function built from Spark SQL expressions, so Catalyst sees the whole plan.
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming", "jobs"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run inside Python workers (pandas UDFs and
# state functions) are shipped by value, so executors need not have the
# package installed or on their path.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

"""Sales-funnel and general-ledger reporting on Apache Spark.

Every job is a function that takes a Spark session and a source of input tables and returns a DataFrame. Jobs are
grouped by domain under :mod:`funnelbook.plans` and :mod:`funnelbook.streaming`.
"""

import sys

from pyspark import cloudpickle

from funnelbook.rules import Rules
from funnelbook.sources.inputs import Location, open_inputs
from funnelbook.sources.schemas import SchemaError

__all__ = ["Location", "Rules", "SchemaError", "open_inputs"]

# Pickle the few executor-side functions by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

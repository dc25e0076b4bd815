"""Customer analytics for retail invoice lines on Spark.

Audits and cleans raw invoice lines, scores and segments customers by recency,
frequency and monetary value, values them, clusters them, compares markets with
significance tests and measures monthly cohort retention.  Every operator is a
DataFrame-to-DataFrame function; ``retailscope.plans`` wires them into jobs that
read a folder of Parquet tables.
"""

__version__ = "0.1.0"

# Python workers on a cluster may not have this package installed: ship the
# code of its vectorised UDFs by value instead of by module reference.
try:
    import sys as _sys

    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass

"""walltrace: Spark-native analytics for the accounting logs of HPC batch systems.

The library turns raw scheduler accounting lines into typed job tables, adds
per-user history features, reports how far requested walltimes are from the
real runtimes, computes workload metrics, trains and scores error-class
models with MLlib, and measures and reduces the shift between workloads.
Every public function is a DataFrame -> DataFrame step that Spark plans and
distributes; nothing whole passes through the driver.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]


def _ship_by_value() -> None:
    """Pickle this package's functions by value, so Python workers need no install."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()

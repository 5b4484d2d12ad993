"""Shipping Python code that runs inside Spark tasks."""

from types import ModuleType

from pyspark import cloudpickle


def ship_by_value(module: ModuleType) -> None:
    """Pickle the functions of ``module`` by value when they are sent to tasks.

    Python workers then run them without importing this package, so a job works
    on a cluster whose executors only have PySpark, numpy and pandas installed.
    """
    cloudpickle.register_pickle_by_value(module)

"""Serialization helpers for distributing task code and fitted models to executors."""

import pickle
import sys

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def register_pickle_by_value(module_name: str) -> None:
    """Register a module or package to be pickled by value, so it need not be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size object along with its pickle-by-value classes, which a plain broadcast omits."""
    return spark.sparkContext.broadcast(_PickleByValueWrapper(value))


class _PickleByValueWrapper:
    """Serializes a value with cloudpickle and unpickles directly to that value."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)

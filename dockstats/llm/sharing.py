"""Broadcast models to executors."""

import pickle
from dataclasses import dataclass

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def share[Value](spark: SparkSession, value: Value) -> Broadcast[Value]:
    """Broadcast a value of bounded size.

    Its class definitions are serialised with it, as executors may not have this package installed.
    """
    return spark.sparkContext.broadcast(_SelfContainedPickle(cloudpickle.dumps(value)))


@dataclass(frozen=True)
class _SelfContainedPickle:
    """Wrapper around pickled bytes that unpickles directly to the original value."""

    pickled: bytes

    def __reduce__(self):
        return pickle.loads, (self.pickled,)

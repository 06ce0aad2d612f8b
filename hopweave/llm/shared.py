"""Broadcast variables for instances of this package's classes."""

from functools import cached_property
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import SparkSession


class PortableBroadcast:
    """A broadcast ``value`` serialized with its class. A plain broadcast needs the class installed on all executors."""

    def __init__(self, spark: SparkSession, value: Any):
        self._pickled = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    @cached_property
    def value(self) -> Any:
        """The broadcast object, deserialized once per task."""
        return cloudpickle.loads(self._pickled.value)

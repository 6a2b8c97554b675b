"""Cache expensive objects in each Python worker for reuse across tasks."""

from collections.abc import Callable
from typing import Generic, TypeVar

from pyspark.sql import SparkSession

T = TypeVar("T")


class WorkerSingleton(Generic[T]):
    """Lazily calls `factory(*arguments)` at most once per worker. Arguments are broadcast, so must be bounded in size."""

    def __init__(
        self, spark: SparkSession, factory: Callable[..., T], *arguments: object
    ) -> None:
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> T:
        """Return this worker's instance, creating it on first use."""
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(*state["arguments"])
        return state["built"]

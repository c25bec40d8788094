"""SparkSession creation, configuration and helpers for running concurrent actions."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import NamedTuple, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


class IntSetting(NamedTuple):
    """An integer tuning parameter in the session config. It affects query plans, never results."""

    key: str
    default: int

    def value(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Broadcast threshold: a join side is broadcast only if its measured size is within this many bytes.
BROADCAST_BYTES = IntSetting("spark.wardline.broadcastBytes", 32 * 1024 * 1024)

# Minimum rows per slice when splitting a skewed key.
MIN_SLICE_ROWS = IntSetting("spark.wardline.minSliceRows", 25_000)

# Quoted fields may contain newlines, so CSV files are not splittable and each is read by a single task.
CSV_FILE_ROWS = IntSetting("spark.wardline.csvFileRows", 100_000)

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Encounter tables compress about 10x, so even small Parquet files are worth splitting across tasks.
    "spark.sql.files.openCostInBytes": str(256 * 1024),
    # The JVM does not JIT-compile larger methods, so wide stages run faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A refresh generates more classes than the default codegen cache holds, which would force recompilation each run.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing a Python call site per expression slows down building a 112-column plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("wardline").config(
        map=_DEFAULTS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def temporary_setting(
    spark: SparkSession, key: str, value: int | str
) -> Iterator[None]:
    """Override a session setting within a ``with`` block and restore it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, preferring AQE's initial partition count if set."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run an independent Spark action per item concurrently, so straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_actions_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run zero-argument Spark actions with ``run_concurrently`` and return their results in order."""
    return run_concurrently(spark, lambda action: action(), actions)

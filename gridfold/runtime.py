"""Spark runtime helpers: session setup, checkpointing, size-aware joins and concurrent jobs."""

import math
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, concat_ws, expr, lit, octet_length, pmod

BROADCAST_BYTES = 128 * 1024 * 1024

# Sorting or grouping this many narrow rows takes about 200 MB in one task.
TASK_ROWS = 1_500_000

# Cell tables compress to a few bytes per row, so default partition sizes would produce very long-running tasks.
SUGGESTED_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "128k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}
_STARTUP_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Start a session with ``SUGGESTED_SETTINGS``, unless overridden by ``settings`` or the cluster config.

    These only affect performance: jobs return the same results in any session and never modify its config.
    """
    builder = SparkSession.builder.appName("gridfold").config(
        map=_STARTUP_SETTINGS | (settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    local_settings = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    for name, value in (
        SUGGESTED_SETTINGS | (local_settings if is_local(spark) else {})
    ).items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder that all executors can reach, which a cluster names in ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="gridfold-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique scratch directory path in shared storage."""
    return f"{get_shared_dir(spark)}/gridfold-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, so it survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize_with_metrics(
    frame: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and collect aggregate metrics over all its rows in the same pass."""
    observation = Observation()
    metric_cols = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return materialize(frame.observe(observation, *metric_cols)), observation.get


@contextmanager
def held(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a ``with`` block. Partitions on a lost executor are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def fits_broadcast(size_in_bytes: int) -> bool:
    """Return whether a measured DataFrame size is within the broadcast threshold."""
    return size_in_bytes <= BROADCAST_BYTES


def with_join_hint(frame: DataFrame, size_in_bytes: int) -> DataFrame:
    """Add a broadcast hint if the DataFrame's measured size allows, or a sort-merge join hint otherwise.

    Spark estimates an exploded DataFrame at the size of its input, so its choice of join strategy is unreliable.
    """
    return broadcast(frame) if fits_broadcast(size_in_bytes) else frame.hint("merge")


def materialize_for_join(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame with a flat schema and add a join hint based on its measured size."""
    frame, metrics = materialize_with_metrics(frame, size=F.sum(row_bytes(frame)))
    return with_join_hint(frame, metrics["size"]) if metrics["size"] else frame.limit(0)


def row_bytes(frame: DataFrame) -> Column:
    """Return an upper bound on the broadcast size in bytes of each row, assuming a flat schema."""
    string_cols = [name for name, dtype in frame.dtypes if dtype == "string"]
    return octet_length(concat_ws("", *string_cols)) + 16 * (len(frame.columns) + 1)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Return the number of tasks needed for at most ``TASK_ROWS`` rows per task, with at least one task per core.

    Spark sizes tasks by compressed bytes, which is a poor predictor of memory use for series and cell data.
    """
    return max(math.ceil(rows / TASK_ROWS), spark.sparkContext.defaultParallelism)


def fits_single_task(rows: int) -> bool:
    """Return whether the row count is small enough to sort or group in a single task."""
    return rows <= TASK_ROWS


def repartition_by_bucket(
    frame: DataFrame, bucket_expr: Column, num_buckets: int
) -> DataFrame:
    """Repartition by ``bucket_expr`` modulo ``num_buckets``, storing the partition id in a ``bucket`` column.

    Two such DataFrames join on ``bucket`` and any additional keys without another shuffle, so rows can be
    co-located by something coarser than the join key.
    """
    return frame.withColumn(
        "bucket", pmod(bucket_expr, lit(num_buckets)).cast("int")
    ).repartitionById(num_buckets, "bucket")


def copartition_by_key(
    key: Sequence[str], rows: int, *frames: DataFrame
) -> list[DataFrame]:
    """Hash-partition join inputs by ``key`` with ``repartition_by_bucket``, sizing buckets for ``rows`` total rows.

    The key columns must have the same types in all inputs.
    """
    return [
        repartition_by_bucket(
            frame, F.hash(*key), estimate_task_count(frame.sparkSession, rows)
        )
        for frame in frames
    ]


def null_safe_filter_join(
    rows: DataFrame,
    other_rows: DataFrame,
    columns: Sequence[str],
    how: str,
    count: int = 0,
) -> DataFrame:
    """Perform a ``left_semi`` or ``left_anti`` join using null-safe equality.

    If the combined row ``count`` is too large for one task, the inputs are sort-merge joined in buckets of bounded size.
    """
    condition = expr(" AND ".join(f"own.{name} <=> other.{name}" for name in columns))
    if fits_single_task(count):
        return rows.alias("own").join(other_rows.alias("other"), condition, how)
    rows, other_rows = copartition_by_key(columns, count, rows, other_rows)
    condition &= expr("own.bucket = other.bucket")
    return (
        rows.alias("own")
        .join(other_rows.alias("other").hint("merge"), condition, how)
        .drop("bucket")
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All must have the same columns, in any order."""
    return reduce(DataFrame.unionByName, frames)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps as concurrent Spark jobs and return their results in order."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's code with the tasks that use it, so executors don't need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])

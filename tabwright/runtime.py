"""Runtime utilities shared by all jobs: scratch directories, checkpointing, bounded collects and concurrent actions."""

import atexit
import math
import pickle
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


class SizeLimitExceededError(ValueError):
    """Raised when a bounded size, such as a model's feature count or number of classes, exceeds its limit."""


class NotConvergedError(ArithmeticError):
    """Raised when an iterative fit reaches its iteration limit without converging."""


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory for checkpoints and default outputs, which all executors must be able to access.

    On a cluster, ``spark.checkpoint.dir`` must be set. A local session falls back to a temporary directory
    that is removed when the process exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="tabwright-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        checkpoint_dir = temp_dir.name
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/scratch-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` so that it is cheap to reuse and survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(df: DataFrame, *metrics: Column) -> tuple:
    """Return the materialized ``df``, followed by ``metrics`` (default: row count) observed in the same pass."""
    observation = Observation()
    named_metrics = {
        f"measure{i}": metric for i, metric in enumerate(metrics or [count("*")])
    }
    materialized_df = materialize(
        df.observe(
            observation, *[metric.alias(name) for name, metric in named_metrics.items()]
        )
    )
    metric_values = observation.get
    return materialized_df, *[metric_values[name] or 0 for name in named_metrics]


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def broadcast_object(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object and its class via cloudpickle; plain broadcasts require executors to import the class."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver, raising rather than truncating if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise SizeLimitExceededError(f"Expected at most {limit} {description}.")
    return rows


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from small driver-side data, such as fitted statistics or model parameters.

    Uses Arrow to avoid Python workers, and a single partition so that the result is written as one file.
    """
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    ).coalesce(1)


def compute_task_count(
    spark: SparkSession, n_rows: int, least: int = 25_000, most: int = 2_000_000
) -> int:
    """Return the number of tasks to use for ``n_rows`` rows.

    Uses as many cores as possible with a minimum of ``least`` rows per task, and adds tasks as needed
    so that none exceeds ``most`` rows.
    """
    usable_cores = min(spark.sparkContext.defaultParallelism, n_rows // least)
    return max(1, usable_cores, math.ceil(n_rows / most))


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a materialized DataFrame that has fewer partitions than cores, before expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max(1, len(actions))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]

"""Materialize intermediate results in the cluster's shared checkpoint folder so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stallbook.sources import files

# Config key for the broadcast threshold, in bytes, applied to the measured size of intermediate results.
BROADCAST_SETTING = "spark.stallbook.broadcastBytes"
_BROADCAST_BYTES = 64 << 20
_TASK_BYTES = 16 << 20
_VARIABLE_WIDTH_TYPES = ("string", "binary", "array", "map", "struct")


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder is None:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        folder = tempfile.mkdtemp(prefix="stallbook-")
    folder = folder.rstrip("/")
    if urlparse(folder).path not in (context.getCheckpointDir() or ""):
        context.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared checkpoint folder."""
    return f"{get_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to compute it once and truncate its lineage."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize the DataFrame and return it with the given aggregate metrics, computed in the same pass."""
    observed, observation = _observe_metrics(rows, metrics)
    return materialize(observed), observation.get


def materialize_iteration(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like ``materialize_with_metrics``, but for state passed between iterations of a loop of unknown length.

    Checkpoints retain Spark's size estimate, and joins multiply estimates, so after several iterations the estimate
    has so many digits that query planning stalls. Writing to Parquet and reading back resets it to the actual size.
    """
    spark = rows.sparkSession
    folder = new_scratch_path(rows.sparkSession, "pass")
    observed, observation = _observe_metrics(rows, metrics)
    observed.write.parquet(folder)
    files.delete_on_exit(spark, folder)
    return spark.read.schema(rows.schema).parquet(folder), observation.get


def compact_partitions(rows: DataFrame, source_bytes: int) -> DataFrame:
    """Coalesce based on the approximate input size to avoid writing one small file per shuffle partition."""
    return rows.coalesce(
        max(
            rows.sparkSession.sparkContext.defaultParallelism,
            source_bytes // _TASK_BYTES,
        )
    )


def _observe_metrics(
    rows: DataFrame, metrics: Mapping[str, Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return (
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ),
        observation,
    )


def materialize_for_join(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame for a join with a large table, adding a broadcast hint if it is small enough.

    AQE would choose the same join strategy, but only after shuffling the large table.
    """
    return materialize_for_join_with_metrics(rows)[0]


def materialize_for_join_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like ``materialize_for_join``, but also return the given aggregate metrics."""
    lengths = [
        F.coalesce(F.octet_length(F.col(name).cast("string")), F.lit(0))
        for name, type_name in rows.dtypes
        if type_name.startswith(_VARIABLE_WIDTH_TYPES)
    ]
    row_bytes = sum(lengths, F.lit(8 * (len(rows.columns) + 1)))
    materialized, metric_values = materialize_with_metrics(
        rows, bytes=F.sum(row_bytes), **metrics
    )
    return broadcast_if_small(materialized, metric_values["bytes"] or 0), metric_values


def broadcast_if_small(rows: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint if the size is within the session's threshold. Larger DataFrames use a shuffle join."""
    return F.broadcast(rows) if can_broadcast(rows.sparkSession, size_bytes) else rows


def can_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether the size is within the session's broadcast threshold."""
    return size_bytes <= int(spark.conf.get(BROADCAST_SETTING, str(_BROADCAST_BYTES)))


def run_in_parallel(spark: SparkSession, action: Callable, arguments: Iterable) -> list:
    """Run a Spark action concurrently over a small set of arguments to keep the cluster utilized."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), argument)
            for argument in arguments
        ]
        return [future.result() for future in futures]

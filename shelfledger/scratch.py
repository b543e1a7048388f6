"""Checkpointing, staging and caching of intermediate results, resilient to executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a single-machine session may leave that setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        sc.setCheckpointDir(configured_dir or _get_local_temp_dir(sc.master))
    return sc.getCheckpointDir()


def _get_local_temp_dir(master: str) -> str:
    if not re.fullmatch(r"local(-cluster)?(\[.*])?", master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return tempfile.mkdtemp(prefix="shelfledger-")


def resolve_output_dir(spark: SparkSession, target: str | None) -> str:
    """Return ``target``, or a new path in shared storage for a trial run with no target."""
    return target or f"{get_shared_dir(spark)}/output-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, truncating the lineage."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_and_release_shuffles(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and clean up upstream shuffle files without waiting for garbage collection."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_KEY)
    conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        # The setting is read when a DataFrame is created, so create a new one.
        return materialize(rows.select("*"))
    finally:
        conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage ``rows`` as Parquet in a new shared storage directory, which is emptied on exit.

    For wide rows with repeated strings, Parquet takes a fraction of the space of a checkpoint.
    """
    spark = rows.sparkSession
    staging_dir = f"{get_shared_dir(spark)}/staged-{uuid.uuid4().hex}"
    rows.write.parquet(staging_dir)
    try:
        yield spark.read.schema(rows.schema).parquet(staging_dir)
    finally:
        spark.range(0).write.mode("overwrite").parquet(staging_dir)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for a block that runs multiple actions on them. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()

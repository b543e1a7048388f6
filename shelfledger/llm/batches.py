"""Utilities for running vectorized code on size-bounded Arrow batches inside Spark tasks."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfledger.scratch import get_shared_dir
from shelfledger.sinks.folders import Folder

Batches = Iterable[pa.RecordBatch]
Columns = Sequence[pa.Array | np.ndarray | Sequence]

_SLICE_BYTES = 3 << 20
_ARROW_BATCH_BYTES = 1 << 20
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BYTES_PER_ROW = 64
_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_ARCHIVE_NAME = f"{_PACKAGE_DIR.name}-tasks.zip"
_SHIP_PACKAGE_LOCK = threading.Lock()


def configure_python_workers(spark: SparkSession) -> None:
    """Ship this package to executors, which may not have it installed, and limit the Arrow batch size.

    Python worker memory is outside the executor heap and is not managed by Spark. A batch size already
    configured on the session is preserved.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, str(_ARROW_BATCH_BYTES))
    with _SHIP_PACKAGE_LOCK:
        if _PACKAGE_DIR.is_dir() and not any(
            name.endswith(_ARCHIVE_NAME) for name in spark.sparkContext.listFiles
        ):
            _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source_path in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                source_path.relative_to(_PACKAGE_DIR.parent).as_posix(),
                source_path.read_bytes(),
            )
    shared_dir = Folder(spark, get_shared_dir(spark))
    shared_dir.write_bytes(_ARCHIVE_NAME, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(f"{shared_dir.path}/{_ARCHIVE_NAME}")


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. It must yield columns in ``schema`` order."""
    configure_python_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            if len(columns) and len(columns[0]):
                yield pa.record_batch(list(columns), schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def create_broadcast_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame with a broadcast hint from rows on the driver."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table).hint("broadcast")


def rebatch_by_bytes(
    batches: Batches, column: str = "text", size: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, flushing after the row that brings ``column`` plus per-row overhead to at least ``size`` bytes."""
    pending, remaining_bytes = [], size
    for batch in batches:
        while len(batch):
            cumulative_bytes = np.cumsum(
                pc.binary_length(batch[column]).to_numpy() + _BYTES_PER_ROW,
                dtype=np.int64,
            )
            num_rows = min(
                np.searchsorted(cumulative_bytes, remaining_bytes) + 1, len(batch)
            )
            pending.append(batch.slice(0, num_rows))
            batch = batch.slice(num_rows)
            remaining_bytes = remaining_bytes - cumulative_bytes[num_rows - 1]
            if remaining_bytes <= 0:
                output_batch = pa.concat_batches(pending)
                pending = []
                remaining_bytes = size
                yield output_batch
    if pending:
        yield pa.concat_batches(pending)


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by ``len(values)``."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    offsets[1:] = np.cumsum(lengths, dtype=np.int64)
    return offsets


def expand_group_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within its group, given the lengths of contiguous groups."""
    group_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        group_indices,
        np.arange(len(group_indices)) - lengths_to_offsets(lengths)[group_indices],
    )


def get_string_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string array's data buffer, and its offsets. The array must have no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by slicing ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Slice ``values`` at ``offsets`` and return the raw bytes of each slice in an Arrow binary array."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def as_objects(values: pa.Array) -> list:
    """Convert an array of non-null scalars to a Python list. Much faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()

"""Helpers for running this package's Python code on executors in size-limited batches."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from threading import Lock
from uuid import uuid4
from weakref import WeakSet
from zipfile import ZipFile

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import silthouse
from silthouse.session import shared_folder
from silthouse.sources.folders import Folder

# Arrays derived from a text are many times its size; this keeps them small and in the CPU cache.
BATCH_BYTES = 2 * 2**20

_LOW_RESOURCE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

_shipped_applications = WeakSet()
_ship_lock = Lock()


def map_column(
    function: Callable[..., pa.Array],
    return_type: str,
    *columns: Column | str,
    batch_bytes: int = BATCH_BYTES,
    once: bool = False,
) -> Column:
    """Apply a function to the given columns as an Arrow UDF.

    ``once`` marks the UDF nondeterministic, so Spark does not inline it into a later filter or call
    and evaluate it again.
    """
    _ship_package(SparkSession.active())

    def compute(*arrays: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(arrays), [str(index) for index in range(len(arrays))]
        )
        results = [
            function(*chunk.columns) for chunk in split_batches([batch], batch_bytes)
        ]
        release_memory()
        return pa.concat_arrays(results)

    udf = F.arrow_udf(compute, return_type)
    return (udf.asNondeterministic() if once else udf)(*columns)


def map_partitions(
    df: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]],
    output_schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Pass each partition's batches to a function that yields output batches as column dicts."""
    _ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(output_schema))

    def compute(batches):
        for columns in function(split_batches(batches, batch_bytes)):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        release_memory()

    return df.mapInArrow(compute, output_schema)


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches to at most ``max_bytes`` each. An oversized row gets its own batch."""
    for batch in batches:
        if len(batch) <= 1 or batch.nbytes <= max_bytes:
            yield batch
        else:
            half = len(batch) // 2
            yield from split_batches([batch[:half], batch[half:]], max_bytes)


def release_memory() -> None:
    """Release unused Arrow memory, or a reused worker would hold on to its peak allocation."""
    pa.default_memory_pool().release_unused()


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Folder]:
    """Provide a shared scratch directory for a multi-step job, cleaned up on exit.

    Every step writes its result there, so losing an executor loses only its running tasks. Within
    the block, the session deletes a step's shuffle files when the step ends rather than at a later
    garbage collection, and sends rows to Python in smaller batches.
    """
    original_conf = {name: spark.conf.get(name) for name in _LOW_RESOURCE_CONF}
    changed = [
        name
        for name, value in _LOW_RESOURCE_CONF.items()
        if value != original_conf[name]
    ]
    try:
        for name in changed:
            spark.conf.set(name, _LOW_RESOURCE_CONF[name])
        with shared_folder(spark).draft() as scratch:
            yield scratch
    finally:
        for name in changed:
            spark.conf.set(name, original_conf[name])


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _ship_package(spark: SparkSession) -> None:
    """Make the library importable on executors, once per application."""
    root = Path(silthouse.__file__).parent
    context = spark.sparkContext
    with _ship_lock:
        # If the library runs from an archive, it was already submitted with the application.
        if context in _shipped_applications or not root.is_dir():
            return
        # Spark keeps this folder for the application's lifetime and serves its files to executors.
        path = Path(SparkFiles.getRootDirectory(), f"{root.name}-{uuid4().hex}.zip")
        with ZipFile(path, "w", strict_timestamps=False) as archive:
            for module in root.rglob("*.py"):
                archive.write(module, module.relative_to(root.parent))
        context.addPyFile(str(path))
        _shipped_applications.add(context)

"""Spark session setup and shared scratch storage that survives executor loss."""

import tempfile
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from silthouse.sources.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_TABLES = 8
# Snappy, the default codec, cannot compress hex digests.
COMPRESSION = "zstd"

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a Spark session with the settings that the library is tuned for."""
    builder = SparkSession.builder.appName("silthouse").config(
        map={
            "spark.sql.session.timeZone": "UTC",
            "spark.sql.adaptive.enabled": "true",
            "spark.sql.adaptive.skewJoin.enabled": "true",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
            "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
            # Every load uses the same few hundred generated classes; cache them across streams.
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.ui.enabled": "false",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def session_with(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """Copy the config into a new session and apply overrides without affecting other jobs."""
    new_session = spark.newSession()
    for name, value in (
        spark.conf.getAll | settings
    ).items() - new_session.conf.getAll.items():
        new_session.conf.set(name, value)
    return new_session


def shared_folder(spark: SparkSession) -> Folder:
    """Return the checkpoint folder. Only local sessions fall back to a temporary directory."""
    path = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not path:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="silthouse-"))
        path = spark.sparkContext.getCheckpointDir()
    return Folder(spark, path)


def new_scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """Return a unique path in the shared folder. Its name is also a valid SQL identifier."""
    return shared_folder(spark) / f"{prefix}_{uuid4().hex[:12]}"


def materialize(rows: DataFrame, within: Folder | None = None) -> DataFrame:
    """Write rows to shared storage and read them back.

    This truncates the lineage like ``checkpoint()`` and gives Spark accurate size statistics, so it
    can choose a broadcast join before any shuffle. Pass a staging folder as ``within`` to have
    intermediate data deleted with it. Otherwise, the data is deleted when the application ends.
    """
    spark = rows.sparkSession
    target = (within or shared_folder(spark).temporary()) / f"rows_{uuid4().hex[:12]}"
    rows.write.parquet(target.path)
    return spark.read.schema(rows.schema).parquet(target.path)


def materialize_measured(
    rows: DataFrame, within: Folder | None = None, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Run ``materialize`` and collect named aggregate metrics during the same write."""
    observation = Observation()
    observed = rows.observe(
        observation, *[expr.alias(name) for name, expr in metrics.items()]
    )
    return materialize(observed, within), observation.get


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently, waiting for all of them before raising a failure."""
    with ThreadPoolExecutor(MAX_CONCURRENT_TABLES) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    failures = [future.exception() for future in futures if future.exception()]
    for error in failures[1:]:
        failures[0].add_note(f"Another job failed as well: {error}")
    return [future.result() for future in futures]

"""Parquet file streams that process all available data on each run, with exactly-once writes."""

import sys
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from silthouse.operators.merge import INSERT, with_change_type
from silthouse.session import session_with
from silthouse.sources.folders import Folder
from silthouse.sources.tables import Table

MAX_FILES_PER_BATCH = 1000


class Position(NamedTuple):
    """A stream position, committed with each table write so that replays can be detected."""

    stream: str
    batch: int
    step: int = 0

    def end_of_batch(self) -> "Position":
        """Return the position after all steps of this batch."""
        return self._replace(step=sys.maxsize)

    def steps_reached_by(self, table: Table) -> int:
        """Count this batch's steps committed to the table. Only the last batch can be replayed."""
        stream, batch, step = table.head().notes.get("position", (None, None, None))
        return step + 1 if (stream, batch) == (self.stream, self.batch) else 0

    def reached_by(self, table: Table) -> bool:
        """Whether the table already holds what the stream delivers here."""
        return self.step < self.steps_reached_by(table)


def get_checkpoint_folder(table: Table) -> Folder:
    """Return the checkpoint folder, nested in the table so both are kept or deleted together."""
    return table.folder / "_checkpoint"


def read_file_stream(
    source: Folder,
    schema: StructType | str | None = None,
    max_files: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Stream a Parquet file, or a folder recursively, reading each file once.

    If no schema is given, the file schemas are merged to pick up columns added since the last run.
    A stateful query opens one state store per shuffle partition, so set ``state_partitions`` below
    the cluster's setting when the state is small.
    """
    spark = source.spark
    if state_partitions:
        spark = session_with(
            spark, {"spark.sql.shuffle.partitions": str(state_partitions)}
        )
    if schema is None:
        schema = spark.read.parquet(
            source.path, mergeSchema=True, recursiveFileLookup=True
        ).schema
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    # Copied or restored files keep their old modification times and must not be skipped as expired.
    reader = reader.option("maxFileAge", "36500d")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # The file source accepts a single file only as a glob pattern.
    path = (
        f"{source.parent.path}/{{{source.name}}}" if source.is_file() else source.path
    )
    return reader.parquet(path)


def drain(
    stream: DataFrame,
    checkpoint: Folder,
    handler: Callable[[DataFrame, Position], None],
    output_mode: str = "append",
    one_batch: bool = False,
) -> None:
    """Call ``handler`` on each micro-batch of data that is new since the last run, then stop.

    A batch that was delivered but not committed to the checkpoint is replayed at the same position.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        handler(batch, Position(checkpoint.read_json("metadata")["id"], batch_id))

    (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .trigger(**{"once" if one_batch else "availableNow": True})
        .start(checkpointLocation=checkpoint.path)
        .awaitTermination()
    )


def append_files(
    source: Folder,
    table: Table,
    max_files: int = MAX_FILES_PER_BATCH,
    after_batch: Callable[[], None] = lambda: None,
) -> None:
    """Append all rows from new files exactly once, reading at most ``max_files`` per batch."""

    def append(batch: DataFrame, position: Position) -> None:
        if not position.reached_by(table):
            table.apply(with_change_type(batch, INSERT), position=position)
            after_batch()

    drain(
        read_file_stream(source, max_files=max_files),
        get_checkpoint_folder(table),
        append,
    )

"""Watermark store that tracks the extraction progress of each source table.

Each table has its own folder of numbered entries, the latest of which is the current watermark.
This lets tables advance concurrently and keeps earlier entries as an audit trail.
"""

from collections.abc import Iterable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from silthouse.config import TableSpec
from silthouse.functions.times import WATERMARK_FLOOR
from silthouse.operators.latest import latest_per_key
from silthouse.sources.folders import Folder

_ENTRY_SCHEMA = """
    schema_name STRING, table_name STRING, watermark_column STRING, last_watermark TIMESTAMP_NTZ,
    entry INT"""


class Watermark(NamedTuple):
    """A watermark value and its entry number."""

    value: datetime
    entry: int


class WatermarkStore:
    """Persists one watermark per source schema and table."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def seed(self, tables: Iterable[TableSpec], keep_existing: bool = False) -> None:
        """Seed each table with ``WATERMARK_FLOOR``, so that its next ingestion is a full load."""
        self.folder.create()
        for spec in tables:
            current = self._last(spec)
            if current is None or not (
                keep_existing or current.value == WATERMARK_FLOOR
            ):
                self._add(spec, WATERMARK_FLOOR, current.entry + 1 if current else 1)

    def fetch(self, spec: TableSpec) -> Watermark:
        """Return a table's watermark. Raise KeyError if unseeded, to avoid a silent full load."""
        current = self._last(spec)
        if current is None:
            raise KeyError(f"no watermark was seeded for {spec.schema}.{spec.name}")
        return current

    def advance(self, spec: TableSpec, value: datetime) -> None:
        """Record a finished extraction. The watermark never moves backwards."""
        current = self.fetch(spec)
        self._add(spec, max(value, current.value), current.entry + 1)

    def read(self) -> DataFrame:
        """Return one row per table with its ``last_watermark``."""
        entries = self.folder.spark.read.json(
            self.folder.path, schema=_ENTRY_SCHEMA, recursiveFileLookup=True
        )
        return latest_per_key(entries, ["schema_name", "table_name"], ["entry"]).drop(
            "entry"
        )

    def _last(self, spec: TableSpec) -> Watermark | None:
        folder = self.folder / spec.schema / spec.name
        if not (file := folder.last("[0-9]*.json")):
            return None
        entry = folder.read_json(file.name)
        return Watermark(
            datetime.fromisoformat(entry["last_watermark"]), entry["entry"]
        )

    def _add(self, spec: TableSpec, value: datetime, number: int) -> None:
        entry = {
            "schema_name": spec.schema,
            "table_name": spec.name,
            "watermark_column": spec.watermark,
            "last_watermark": value.isoformat(),
            "entry": number,
        }
        (self.folder / spec.schema / spec.name).write_json(f"{number:08d}.json", entry)

"""The warehouse: a list of tables, a location, and the jobs that keep its layers current."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial
from graphlib import TopologicalSorter
from operator import call

from pyspark.sql import SparkSession

from silthouse.config import TableSpec
from silthouse.functions.times import to_naive_utc
from silthouse.plans.gold import load_gold
from silthouse.plans.ingest import IngestResult, ingest_table
from silthouse.plans.progress import LoadProgress, iter_low_watermarks
from silthouse.plans.rebuild import Replay
from silthouse.plans.silver import (
    LateLoadError,
    load_silver,
    load_time,
    delete_missing_keys,
)
from silthouse.session import run_concurrently, shared_folder
from silthouse.sources.catalog import create_namespace
from silthouse.sources.folders import Folder
from silthouse.sources.history_tables import HistoryTable
from silthouse.sources.systems import Source
from silthouse.sources.tables import Table
from silthouse.sources.watermarks import WatermarkStore


class Warehouse:
    """Bronze, silver and gold layers under one root location. Every job is safe to rerun.

    All state is stored in that location, so each run can use a new instance in a new session.

    Args:
        catalog: If given, tables are also registered as ``<catalog>_silver.<table>`` and
            ``<catalog>_gold.<table>``.
        bronze_paths: Bronze path overrides for tables whose extracts are written by another tool.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        tables: Sequence[TableSpec],
        catalog: str | None = None,
        bronze_paths: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.root = Folder(spark, location)
        self.tables = _sort_by_dependencies(tables)
        self.catalog = catalog
        self.bronze_paths = dict(bronze_paths or {})
        self.watermarks = WatermarkStore(self.root / "watermarks")

    def bronze(self, name: str) -> Folder:
        return Folder(
            self.spark, self.bronze_paths.get(name, f"{self.root.path}/bronze/{name}")
        )

    def silver(self, name: str) -> Table:
        spec = self.tables[name]
        return Table(self.root / "silver" / name, spec.keys, spec.range_by)

    def gold(self, name: str) -> HistoryTable:
        return HistoryTable(self.root / "gold" / name, self.tables[name].keys)

    def run(
        self,
        sources: Mapping[str, Source],
        run_time: datetime | None = None,
        until: datetime | None = None,
    ) -> list[IngestResult]:
        """Run the pipeline from the sources to gold. Silver starts once every table is ingested."""
        self.set_up()
        ingest_results = self.ingest(sources, run_time, until)
        self.refresh()
        return ingest_results

    def set_up(self) -> None:
        """Create the bronze location and the namespaces, and seed the missing watermarks."""
        (self.root / "bronze").create()
        for layer in ("silver", "gold") if self.catalog else ():
            self._namespace(layer)
        self.watermarks.seed(self.tables.values(), keep_existing=True)

    def ingest(
        self,
        sources: Mapping[str, Source],
        run_time: datetime | None = None,
        until: datetime | None = None,
    ) -> list[IngestResult]:
        """Ingest every table's pending rows into bronze.

        If a table fails, its watermark is not advanced and the run fails after the others finish.
        """
        run_time = to_naive_utc(run_time or datetime.now(UTC))

        def ingest_source(spec: TableSpec) -> IngestResult:
            if run_time < load_time(self.silver(spec.name).head()):
                raise ValueError(
                    f"{spec.name} already holds a load from after {run_time}"
                )
            source = sources[spec.name]
            bronze = self.bronze(spec.name)
            return ingest_table(spec, source, self.watermarks, bronze, run_time, until)

        return run_concurrently(self.spark, ingest_source, self.tables.values())

    def refresh(self, with_gold: bool = True, run_time: datetime | None = None) -> None:
        """Merge unprocessed bronze loads into silver and propagate each one to gold.

        A load is applied to a table only after its dimensions, and to gold only once it has
        succeeded in every silver table. Otherwise, tables and loads run concurrently. External
        extracts are timestamped ``run_time``. An out-of-order load raises ``LateLoadError``.
        """
        progress = {name: LoadProgress(name) for name in self.tables}
        run_time = run_time or datetime.now(UTC)

        def refresh_silver(spec: TableSpec) -> None:
            dependencies = [
                progress[name] for name in _table_dependencies(spec) if name in progress
            ]
            with progress[spec.name] as table_progress:
                load_silver(
                    spec,
                    self.bronze(spec.name),
                    self.silver(spec.name),
                    {
                        lookup.table: self.silver(lookup.table)
                        for lookup in spec.lookups
                    },
                    before_load=lambda loaded_at: [
                        dep.wait_for(loaded_at) for dep in dependencies
                    ],
                    after_load=table_progress.reach,
                    run_time=run_time,
                )
            self._register(self.silver(spec.name))

        def refresh_gold(spec: TableSpec) -> None:
            for low_watermark in iter_low_watermarks(progress.values()):
                self._load_gold(
                    spec, until=low_watermark, more_follow=low_watermark < datetime.max
                )
            self._register(self.gold(spec.name))

        jobs = [partial(refresh_silver, spec) for spec in self.tables.values()]
        jobs += [partial(refresh_gold, spec) for spec in self._versioned() if with_gold]
        run_concurrently(self.spark, call, jobs)

    def catch_up_gold(self, run_time: datetime | None = None) -> None:
        """Load only gold, so it can be scheduled separately. See ``load_gold`` for ``run_time``."""

        def catch_up_table(spec: TableSpec) -> None:
            self._load_gold(spec, run_time=run_time)
            self._register(self.gold(spec.name))

        run_concurrently(self.spark, catch_up_table, self._versioned())

    def rebuild(self) -> None:
        """Restore lost tables from bronze. If only silver was lost, update gold incrementally.

        External extracts have no load times to replay; the next ``refresh`` reloads them in full.
        """
        progress = {name: LoadProgress(name) for name in self.tables}

        def restore_table(replay: Replay) -> None:
            name = replay.spec.name
            with progress[name]:
                for dimension in replay.dimensions:
                    progress[dimension].wait_for(datetime.max)
                if not replay.spec.plain_extracts:
                    replay.restore(self.silver(name), self.gold(name))
            for table in (self.silver(name), self.gold(name)):
                self._register(table)

        with self._replays() as replays:
            run_concurrently(self.spark, restore_table, replays.values())

    def recover(self) -> list[str]:
        """Like ``refresh``, but restate tables with a late-arriving load and return their names.

        Values that other tables have already looked up from them are not updated.
        """
        restated = []
        while True:
            try:
                self.refresh()
                return restated
            except LateLoadError as exc:
                with self._replays() as replays:
                    replays[exc.table].restate(
                        self.silver(exc.table), self.gold(exc.table)
                    )
                restated.append(exc.table)

    def retire(
        self, sources: Mapping[str, Source], run_time: datetime | None = None
    ) -> dict:
        """Propagate source hard deletes, which watermarks cannot detect, to the versioned tables.

        A key missing from its source is deleted from silver and expired in gold at ``run_time``.
        Referencing rows, bronze and watermarks are unchanged. Returns deleted key counts by table.
        """
        run_time = to_naive_utc(run_time or datetime.now(UTC))

        def apply_deletes(spec: TableSpec) -> tuple[str, int]:
            silver = self.silver(spec.name)
            source_keys_df = sources[spec.name].keys(spec.keys)
            deleted_count = (
                delete_missing_keys(silver, source_keys_df, run_time)
                if silver.exists()
                else 0
            )
            self._register(silver)
            return spec.name, deleted_count

        self.refresh(run_time=run_time)
        deleted_counts = dict(
            run_concurrently(self.spark, apply_deletes, self._versioned())
        )
        self.catch_up_gold()
        return deleted_counts

    def compact(self) -> None:
        """Compact the small files of every table in which several loads share a key range."""

        def compact_table(table: Table) -> None:
            head = table.head()
            if any(len(head.partitions[name]) > 1 for name in head.key_ranges):
                table.compact()
                self._register(table)

        tables = [
            layer(name) for layer in (self.silver, self.gold) for name in self.tables
        ]
        run_concurrently(self.spark, compact_table, tables)

    @contextmanager
    def _replays(self) -> Iterator[dict[str, Replay]]:
        with shared_folder(self.spark).draft() as scratch:
            replays = {}
            for name, spec in self.tables.items():
                dimensions = {
                    lookup.table: replays[lookup.table] for lookup in spec.lookups
                }
                replays[name] = Replay(spec, self.bronze(name), dimensions, scratch)
            yield replays

    def _versioned(self) -> list[TableSpec]:
        return [spec for spec in self.tables.values() if spec.history]

    def _load_gold(self, spec: TableSpec, **options: datetime | bool | None) -> None:
        silver = self.silver(spec.name)
        target = self.gold(spec.name).folder
        load_gold(silver, target, spec.keys, versioning=spec.versioning, **options)

    def _namespace(self, layer: str) -> str:
        name = f"{self.catalog}_{layer}"
        create_namespace(name, self.root / layer)
        return name

    def _register(self, table: Table) -> None:
        if self.catalog and table.exists():
            table.register(
                f"{self._namespace(table.folder.parent.name)}.{table.folder.name}"
            )


def _table_dependencies(spec: TableSpec) -> list[str]:
    return [*(lookup.table for lookup in spec.lookups), *spec.after]


def _sort_by_dependencies(tables: Sequence[TableSpec]) -> dict[str, TableSpec]:
    """Return the table specs keyed by name, in topological order with dependencies first."""
    by_name = {spec.name: spec for spec in tables}
    if (
        unknown := {lookup.table for spec in tables for lookup in spec.lookups}
        - by_name.keys()
    ):
        raise ValueError(f"lookups name tables that are not listed: {sorted(unknown)}")
    names = TopologicalSorter(
        {spec.name: _table_dependencies(spec) for spec in tables}
    ).static_order()
    return {name: by_name[name] for name in names if name in by_name}

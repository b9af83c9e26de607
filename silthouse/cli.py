"""Run warehouse jobs from a shell or a scheduler: ``python -m silthouse --help``."""

import argparse
import json
import logging
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path
from pkgutil import resolve_name

from pyspark.sql import SparkSession

from silthouse.config import TableSpec
from silthouse.plans.audit import audit_history
from silthouse.plans.ingest import IngestResult
from silthouse.plans.warehouse import Warehouse
from silthouse.session import build_session
from silthouse.sources.folders import Folder
from silthouse.sources.systems import JdbcSource, ParquetSource, Source


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if spark is None:
        logging.basicConfig(format="%(asctime)s %(message)s")
        logging.getLogger("silthouse").setLevel(logging.INFO)
    warehouse = Warehouse(
        spark or build_session(), args.location, args.tables, args.catalog
    )
    match args.job:
        case "run":
            _print_ingest_results(
                warehouse.run(
                    _build_sources(warehouse, args), args.run_time, args.until
                )
            )
        case "ingest":
            warehouse.set_up()
            _print_ingest_results(
                warehouse.ingest(
                    _build_sources(warehouse, args), args.run_time, args.until
                )
            )
        case "silver":
            warehouse.refresh(with_gold=False, run_time=args.run_time)
        case "gold":
            warehouse.catch_up_gold()
        case "retire":
            for table, key_count in warehouse.retire(
                _build_sources(warehouse, args), args.run_time
            ).items():
                print(f"{table}: {key_count} keys retired")
        case "rebuild":
            warehouse.rebuild()
        case "recover":
            print(f"restated: {', '.join(warehouse.recover()) or 'nothing'}")
        case "compact":
            warehouse.compact()
        case "audit":
            _audit_history(warehouse)
        case "reset":
            if unknown_tables := set(args.names) - warehouse.tables.keys():
                raise SystemExit(
                    f"not in the table list: {', '.join(sorted(unknown_tables))}"
                )
            warehouse.watermarks.seed([warehouse.tables[name] for name in args.names])


def load_table_specs(argument: str) -> Sequence[TableSpec]:
    """A table list as JSON text or a JSON file, or, for cleaning rules, as module:NAME."""
    if argument.endswith(".json"):
        argument = Path(argument).read_text()
    if argument.lstrip().startswith("["):
        return [TableSpec.from_json(entry) for entry in json.loads(argument)]
    return resolve_name(argument)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="silthouse", description="Load a warehouse.")
    parser.add_argument("--location", required=True, help="the warehouse's folder")
    parser.add_argument(
        "--tables", required=True, type=load_table_specs, help=load_table_specs.__doc__
    )
    parser.add_argument(
        "--catalog", help="register tables in CATALOG_silver and CATALOG_gold"
    )

    time_parser, source_parser = (
        argparse.ArgumentParser(add_help=False) for _ in range(2)
    )
    time_parser.add_argument(
        "--run-time", type=datetime.fromisoformat, help="default: now, UTC"
    )
    source_group = source_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--data-dir", help="a folder with one <table>.parquet per table"
    )
    source_group.add_argument(
        "--jdbc", type=Path, help="a JSON file of JDBC options, with the url"
    )

    add_job = parser.add_subparsers(dest="job", required=True).add_parser
    for ingest_parser in (
        add_job(
            "run",
            parents=[source_parser, time_parser],
            help="ingest, then load silver and gold",
        ),
        add_job(
            "ingest",
            parents=[source_parser, time_parser],
            help="land the source's new rows in bronze",
        ),
    ):
        ingest_parser.add_argument(
            "--until", type=datetime.fromisoformat, help="the last watermark"
        )
    add_job(
        "silver", parents=[time_parser], help="merge unseen bronze loads into silver"
    )
    add_job("gold", help="take unseen silver loads into gold")
    add_job(
        "retire",
        parents=[source_parser, time_parser],
        help="close the keys that the source no longer has",
    )
    add_job("rebuild", help="restore lost silver and gold tables from bronze")
    add_job("recover", help="take in loads that came too late, restating the history")
    add_job("compact", help="gather each table's small files")
    add_job("audit", help="check gold against silver and itself; fail if it is unsound")
    reset_parser = add_job(
        "reset", help="make the next ingestion of some tables a full load"
    )
    reset_parser.add_argument("names", nargs="+", metavar="table")
    return parser


def _build_sources(warehouse: Warehouse, args: argparse.Namespace) -> dict[str, Source]:
    spark, tables = warehouse.spark, warehouse.tables
    if args.data_dir:
        data_dir = Folder(spark, args.data_dir)
        state_dir = warehouse.root / "source_files"
        return {
            name: ParquetSource(data_dir / f"{name}.parquet", state_dir / name)
            for name in tables
        }
    options = json.loads(args.jdbc.read_text())
    url = options.pop("url")
    return {
        name: JdbcSource(
            spark, url, f"{spec.schema}.{name}", spec.keys[0], options=options
        )
        for name, spec in tables.items()
    }


def _audit_history(warehouse: Warehouse) -> None:
    failed_checks = audit_history(warehouse).filter("violations > 0").collect()
    if failed_checks:
        raise SystemExit(
            "\n".join(
                f"{table}: {n} violate '{rule}'" for table, rule, n in failed_checks
            )
        )
    print("history is sound")


def _print_ingest_results(results: Sequence[IngestResult]) -> None:
    for result in results:
        print(f"{result.table}: {result.batch_name or 'nothing new'}")

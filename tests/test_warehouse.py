import json
from dataclasses import replace
from decimal import Decimal
from pathlib import Path
from urllib.parse import unquote

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from silthouse import cli, music
from silthouse.config import Lookup, TableSpec, WriteMode
from silthouse.functions.cleaning import upper_case
from silthouse.functions.times import timestamp_literal
from silthouse.operators.history import END, IS_CURRENT, START, VALIDITY_COLUMNS
from silthouse.operators.merge import INSERT, with_change_type
from silthouse.plans.audit import audit_history
from silthouse.plans.gold import load_gold, load_history, repair_gold
from silthouse.plans.silver import LateLoadError, load_log, load_silver, rescued_values
from silthouse.plans.warehouse import Warehouse
from silthouse.session import run_concurrently
from silthouse.sources import key_ranges
from silthouse.sources.history_tables import HistoryTable
from silthouse.sources.systems import DataFrameSource
from tests.support import (
    assert_rows,
    to_multiset,
    get_data_file_mtimes,
    day,
    create_df,
    write_bronze_load,
    run_and_stop,
    corrupt_files,
)

SCHEMA = "id BIGINT, name STRING, changed TIMESTAMP_NTZ"
ITEMS_SPEC = TableSpec("items", "id", "changed", rules=(upper_case("name"),))
MISSPELT_ITEMS_SPEC = replace(ITEMS_SPEC, rules=(upper_case("typo"),))
SALES_SPEC = TableSpec(
    "sales", "sale", "changed", lookups=(Lookup("items", "id", "name", "string"),)
)


@pytest.fixture
def warehouse(spark, folder):
    return Warehouse(spark, (folder / "ware house").path, [ITEMS_SPEC])


def versions(warehouse, *columns):
    return warehouse.gold("items").read().select("id", *columns, START, END)


def test_initial_incremental_and_noop_runs(spark, folder):
    def run(run_time, *rows):
        warehouse = Warehouse(spark, folder.path, [ITEMS_SPEC], catalog="shop")
        warehouse.run(
            {"items": DataFrameSource(create_df(spark, SCHEMA, *rows))}, run_time
        )
        return to_multiset(
            spark.table("shop_gold.items").select("items_sk", "id", START)
        )

    initial_keys = run(day(10), (1, "a", day(1)), (2, "b", day(1)), (None, "c", day(1)))
    updated_rows = (
        (1, "a", day(1)),
        (2, "b", day(11)),
        (None, "d", day(11)),
        (4, "e", day(11)),
    )
    updated_keys = run(day(12), *updated_rows)
    mtimes = get_data_file_mtimes(folder)
    assert run(day(13), *updated_rows) == updated_keys > initial_keys
    assert get_data_file_mtimes(folder) == mtimes
    gold_df = spark.table("shop_gold.items")
    assert_rows(
        gold_df.select("id", "name", *VALIDITY_COLUMNS),
        (1, "A", True, day(10), None),
        (2, "B", False, day(10), day(12)),
        (2, "B", True, day(12), None),
        (None, "C", False, day(10), day(12)),
        (None, "D", True, day(12), None),
        (4, "E", True, day(12), None),
    )
    current_df = gold_df.filter(IS_CURRENT).drop("items_sk", *VALIDITY_COLUMNS)
    assert to_multiset(current_df) == to_multiset(spark.table("shop_silver.items"))


def test_gold_catch_up_backfills_every_version(warehouse):
    for load_day, name in enumerate(["a", "b", "B", "a"], 1):
        write_bronze_load(
            warehouse.bronze("items"), day(load_day), SCHEMA, (1, name, day(1))
        )
    warehouse.refresh(with_gold=False)
    warehouse.catch_up_gold()
    assert_rows(
        versions(warehouse, "name"),
        (1, "A", day(1), day(2)),
        (1, "B", day(2), day(4)),
        (1, "A", day(4), None),
    )
    head = warehouse.gold("items").head()
    warehouse.catch_up_gold()
    assert warehouse.gold("items").head() == head


@pytest.mark.parametrize("stop_after", [1, 3])
def test_interrupted_run_resumes_without_reprocessing_loads(warehouse, stop_after):
    bronze = warehouse.bronze("items")
    silver = warehouse.silver("items")
    processed_loads = []
    for load_day, name in enumerate("aba", 1):
        write_bronze_load(bronze, day(load_day), SCHEMA, (1, name, day(1)))
    run_and_stop(
        lambda hook: load_silver(ITEMS_SPEC, bronze, silver, after_load=hook),
        stop_after,
    )
    assert_rows(silver.read().select("name", "ingested_at"), ("A", day(stop_after)))
    write_bronze_load(bronze, day(4), SCHEMA, (2, "late", day(1)))
    load_silver(ITEMS_SPEC, bronze, silver, before_load=processed_loads.append)
    assert processed_loads == [day(load_day) for load_day in range(stop_after + 1, 5)]
    assert_rows(
        silver.read().select("name", "ingested_at"), ("A", day(3)), ("LATE", day(4))
    )


def test_late_rows_with_same_load_time_reach_gold(warehouse):
    for key in (1, 2):
        write_bronze_load(warehouse.bronze("items"), day(1), SCHEMA, (key, "a", day(1)))
        warehouse.refresh()
    assert_rows(versions(warehouse), (1, day(1), None), (2, day(1), None))


def test_late_load_is_rejected_until_recovery_restates_history(warehouse):
    bronze = warehouse.bronze("items")
    write_bronze_load(bronze, day(2), SCHEMA, (1, "new", day(1)), (2, "same", day(1)))
    warehouse.refresh()
    (original_sk,) = (
        versions(warehouse, "items_sk").filter("id = 1").select("items_sk").first()
    )
    write_bronze_load(bronze, day(1), SCHEMA, (1, "old", day(1)), (2, "same", day(1)))
    with pytest.raises(LateLoadError, match="recover the warehouse"):
        warehouse.refresh()
    assert_rows(
        versions(warehouse, "name"), (1, "NEW", day(2), None), (2, "SAME", day(2), None)
    )

    write_bronze_load(bronze, day(3), SCHEMA, (1, "next", day(1)))
    assert warehouse.recover() == ["items"]
    mtimes = get_data_file_mtimes(warehouse.root)
    assert warehouse.recover() == []

    assert get_data_file_mtimes(warehouse.root) == mtimes
    assert_rows(
        versions(warehouse, "name", F.col("items_sk") == original_sk),
        (1, "OLD", False, day(1), day(2)),
        (1, "NEW", True, day(2), day(3)),
        (1, "NEXT", False, day(3), None),
        (2, "SAME", False, day(1), None),
    )
    assert_rows(audit_history(warehouse).select("violations"), *[(0,)] * 4)


def test_loads_skip_closed_partition_and_reads_prune_expired_versions(warehouse):
    bronze = warehouse.bronze("items")
    gold = warehouse.gold("items")
    for load_day, name in enumerate("abc", 1):
        write_bronze_load(
            bronze, day(load_day), SCHEMA, *[(key, name, day(1)) for key in range(50)]
        )
    warehouse.refresh()

    def count_scanned_rows(df):
        files = [unquote(file.removeprefix("file:")) for file in df.inputFiles()]
        return sum(pq.read_metadata(file).num_rows for file in files)

    assert [count_scanned_rows(gold.at(day(as_of_day))) for as_of_day in (1, 3, 4)] == [
        150,
        100,
        50,
    ]
    assert_rows(gold.at(day(2)).groupBy("name").count(), ("B", 50))
    assert_rows(gold.on(day(3).date()).groupBy("name").count(), ("B", 50), ("C", 50))

    corrupt_files(
        file for file in get_data_file_mtimes(gold.folder) if "=closed" in str(file)
    )
    write_bronze_load(bronze, day(4), SCHEMA, (7, "d", day(1)))
    warehouse.refresh()
    gold.compact()
    assert_rows(gold.on(day(4).date()).groupBy("name").count(), ("C", 50), ("D", 1))


@pytest.mark.parametrize(
    ("option", "expected"),
    [
        ({"ignore": ["changed"]}, [("A", 11, 13), ("B", 13, 14), ("C", 14, None)]),
        ({"refuse_older": True}, [("A", 11, 12), ("A", 12, 14), ("C", 14, None)]),
        (
            {"source_time": True},
            [("A", 1, 5), ("A", 5, 5), ("B", 5, 6), ("C", 6, None)],
        ),
    ],
    ids=["ignore", "refuse older", "source time"],
)
def test_each_option_applies_to_incremental_loads_and_rebuild(
    spark, folder, option, expected
):
    for load_day, (name, changed_day) in enumerate(
        [("a", 1), ("a", 5), ("b", 3), ("c", 6)], 11
    ):
        write_bronze_load(
            folder / "bronze", day(load_day), SCHEMA, (1, name, day(changed_day))
        )
    specs = [replace(ITEMS_SPEC, **option)]
    paths = {"items": (folder / "bronze").path}
    incremental, rebuilt = (
        Warehouse(spark, (folder / name).path, specs, None, paths) for name in "ab"
    )
    run_concurrently(spark, lambda job: job(), [incremental.refresh, rebuilt.rebuild])
    expected_rows = [
        (1, name, day(start), end and day(end)) for name, start, end in expected
    ]
    assert_rows(versions(incremental, "name"), *expected_rows)
    assert to_multiset(rebuilt.gold("items").read()) == to_multiset(
        incremental.gold("items").read()
    )


def test_retired_key_is_closed_once_and_can_be_reinserted(spark, warehouse):
    def create_sources(*rows):
        return {"items": DataFrameSource(create_df(spark, SCHEMA, *rows))}

    warehouse.run(
        create_sources((1, "a", day(1)), (2, "b", day(1)), (None, "c", day(1))), day(10)
    )
    sources = create_sources(
        (2, "changed unseen", None), (None, "c", day(1)), (3, "never landed", None)
    )
    assert warehouse.retire(sources, day(11)) == {"items": 1}
    mtimes = get_data_file_mtimes(warehouse.root)
    assert warehouse.retire(sources, day(12)) == {"items": 0}
    assert get_data_file_mtimes(warehouse.root) == mtimes
    assert_rows(
        warehouse.silver("items").read().select("id", "name"), (2, "B"), (None, "C")
    )

    warehouse.run(create_sources((1, "a", day(13))), day(14))
    assert_rows(
        versions(warehouse).filter("id = 1"), (1, day(10), day(11)), (1, day(14), None)
    )
    assert_rows(audit_history(warehouse).select("violations"), *[(0,)] * 4)


def test_plain_extracts_form_one_load_per_run_and_last_file_takes_precedence(
    spark, folder
):
    warehouse = Warehouse(
        spark, folder.path, [replace(ITEMS_SPEC, plain_extracts=True)]
    )

    def run(run_time, **rows_by_file):
        for name, rows in rows_by_file.items():
            path = Path(warehouse.bronze("items").create().path, f"{name}.parquet")
            pq.write_table(create_df(spark, SCHEMA, *rows).toArrow(), path)
        warehouse.refresh(run_time=run_time)
        return get_data_file_mtimes(folder)

    mtimes = run(
        day(10), b=[(1, "last", day(1))] * 2, a=[(1, "first", day(9)), (2, "x", day(1))]
    )
    assert run(day(11)) == mtimes
    run(day(12), c=[(1, "last", day(1)), (2, "y", day(1))])
    assert_rows(
        versions(warehouse, "name"),
        (1, "LAST", day(10), None),
        (2, "X", day(10), day(12)),
        (2, "Y", day(12), None),
    )


def test_load_history_tracks_catalog_table_by_name(spark):
    def run(run_time, *rows):
        stock_df = create_df(
            spark, "shop INT, item STRING, count INT, ingested_at TIMESTAMP_NTZ", *rows
        )
        stock_df.createOrReplaceTempView("stock")
        load_history(spark, "stock", "stock_history", "shop, item", run_time)
        return to_multiset(spark.table("stock_history"))

    assert run(day(9)) == to_multiset([])
    run(day(10), (1, None, 5, day(1)), (1, "a", 6, day(2)))
    updated_rows = (1, None, 4, day(3)), (1, "a", 0, day(2))
    assert run(day(11), *updated_rows) == run(day(12), *updated_rows)
    assert_rows(
        spark.table("stock_history").drop("stock_history_sk", "shop", "ingested_at"),
        (None, 5, False, day(10), day(11)),
        (None, 4, True, day(11), None),
        ("a", 6, True, day(10), None),
    )


def test_type_widening_preserves_decimal_and_float_values(warehouse):
    narrow_row = (1, "", None, Decimal("1.25"), 0.5)
    wide_row = (2, "", None, Decimal("1234.505"), 1e300)
    bronze = warehouse.bronze("items")
    write_bronze_load(
        bronze, day(1), f"{SCHEMA}, price DECIMAL(5,2), rate FLOAT", narrow_row
    )
    write_bronze_load(
        bronze,
        day(2),
        f"{SCHEMA}, price DECIMAL(10,3), rate DOUBLE",
        narrow_row,
        wide_row,
    )
    warehouse.refresh()
    expected = (1, *narrow_row[3:], day(1), None), (2, *wide_row[3:], day(2), None)
    assert_rows(versions(warehouse, "price", "rate"), *expected)


def test_external_rescued_data_column_is_excluded_from_silver(warehouse):
    write_bronze_load(
        warehouse.bronze("items"),
        day(1),
        f"{SCHEMA}, _rescued_data STRING",
        (1, "", None, "{}"),
    )
    warehouse.refresh(with_gold=False)
    columns = warehouse.silver("items").read().columns
    assert columns == ["id", "name", "changed", "hash_diff", "ingested_at"]


def test_schema_drift_does_not_fail_load(spark, folder, warehouse):
    bronze = warehouse.bronze("items")
    write_bronze_load(
        bronze, day(1), f"{SCHEMA}, size INT", (1, "a", day(1), 5), (2, "b", day(1), 6)
    )
    warehouse.refresh()
    drifted_schema = f"{SCHEMA}, size STRING, label STRING"
    write_bronze_load(
        bronze,
        day(2),
        drifted_schema,
        (1, "a", day(1), " 5", None),
        (2, "b", day(1), "n/a", "x"),
    )
    write_bronze_load(bronze, day(3), SCHEMA, (3, "c", day(1)))
    warehouse.refresh()
    assert_rows(
        versions(warehouse, "size", "label"),
        (1, 5, None, day(1), None),
        (2, 6, None, day(1), day(2)),
        (2, None, "x", day(2), None),
        (3, None, None, day(3), None),
    )
    assert_rows(
        rescued_values(warehouse.silver("items")).read(), (2, day(2), '{"size":"n/a"}')
    )
    assert "rescued_data" not in warehouse.silver("items").read().columns

    rebuilt = Warehouse(
        spark, (folder / "new").path, [ITEMS_SPEC], bronze_paths={"items": bronze.path}
    )
    rebuilt.rebuild()
    assert to_multiset(versions(rebuilt, "size", "label")) == to_multiset(
        versions(warehouse, "size", "label")
    )


def test_key_types_widen_and_column_names_are_case_insensitive(warehouse):
    write_bronze_load(
        warehouse.bronze("items"),
        day(1),
        SCHEMA.replace("BIGINT", "INT"),
        (1, "a", day(1)),
    )
    write_bronze_load(
        warehouse.bronze("items"),
        day(2),
        SCHEMA.upper(),
        (1, "a", day(1)),
        (2**40, "b", day(1)),
    )
    warehouse.refresh()
    assert_rows(
        versions(warehouse, "name"), (1, "A", day(1), None), (2**40, "B", day(2), None)
    )


def test_failed_dimension_blocks_dependent_fact_load(spark, folder):
    warehouse = Warehouse(spark, folder.path, [SALES_SPEC, MISSPELT_ITEMS_SPEC])
    write_bronze_load(warehouse.bronze("items"), day(1), SCHEMA, (1, "a", day(1)))
    sales_schema = "sale INT, id BIGINT, changed TIMESTAMP_NTZ"
    write_bronze_load(warehouse.bronze("sales"), day(1), sales_schema, (7, 1, day(1)))
    with pytest.raises(StreamingQueryException, match="typo"):
        warehouse.refresh()
    assert not warehouse.silver("sales").exists()

    fixed_warehouse = Warehouse(spark, folder.path, [SALES_SPEC, ITEMS_SPEC])
    fixed_warehouse.refresh()
    assert_rows(fixed_warehouse.gold("sales").read().select("sale", "name"), (7, "A"))


def test_failed_user_load_blocks_silver_plays_and_all_gold_tables(spark, small_data):
    invalid_specs = [
        replace(music.USERS, rules=(upper_case("typo"),)),
        *music.TABLES[1:],
    ]
    warehouse = music.new_warehouse(spark, invalid_specs, archives_in=small_data)
    with pytest.raises(StreamingQueryException, match="typo"):
        warehouse.refresh()
    assert (
        warehouse.silver("dim_track").exists()
        and not warehouse.silver("fact_stream").exists()
    )
    assert not (warehouse.root / "gold").exists()

    fixed_warehouse = Warehouse(
        spark, warehouse.root.path, music.TABLES, None, warehouse.bronze_paths
    )
    fixed_warehouse.refresh()
    for spec in music.VERSIONED_TABLES:
        keys_df = (
            music.read_archive(spark, small_data, spec).select(*spec.keys).distinct()
        )
        assert to_multiset(
            fixed_warehouse.gold(spec.name).current().select(*spec.keys)
        ) == to_multiset(keys_df)


def test_lookup_on_unknown_table_raises(spark, folder):
    with pytest.raises(ValueError, match="items"):
        Warehouse(spark, folder.path, [SALES_SPEC])


def test_rebuild_matches_incremental_loads_including_surrogate_keys(
    spark, folder, data_dirs, monkeypatch
):
    monkeypatch.setattr(key_ranges, "ROWS_PER_RANGE", 5)
    monkeypatch.setattr(key_ranges, "MAX_RANGES", 8)
    specs = [
        replace(music.USERS, tracked=("country",)),
        replace(music.ARTISTS, mode=WriteMode.INSERT_IF_ABSENT),
        music.TRACKS,
        music.DATES,
        music.PLAYS,
    ]
    incremental, rebuilt = (
        music.new_warehouse(spark, specs, data_dirs[1]) for _ in range(2)
    )
    run_concurrently(spark, lambda job: job(), [incremental.refresh, rebuilt.rebuild])
    assert len(incremental.silver("fact_stream").head().key_ranges) > 1
    for spec in specs:
        assert to_multiset(rebuilt.silver(spec.name).read()) == to_multiset(
            incremental.silver(spec.name).read()
        )
        if spec.history:
            assert to_multiset(rebuilt.gold(spec.name).read()) == to_multiset(
                incremental.gold(spec.name).read()
            )
    assert_rows(audit_history(incremental).select("violations"), *[(0,)] * 16)


def test_incremental_loads_resume_after_rebuild(warehouse):
    bronze = warehouse.bronze("items")
    write_bronze_load(bronze, day(1), SCHEMA, (1, "a", day(1)), (2, "a", day(1)))
    write_bronze_load(bronze, day(2), SCHEMA, (1, "b", day(1)))
    warehouse.rebuild()
    mtimes = get_data_file_mtimes(warehouse.root)
    warehouse.rebuild()
    warehouse.refresh()
    assert get_data_file_mtimes(warehouse.root) == mtimes
    write_bronze_load(bronze, day(3), SCHEMA, (1, "c", day(1)), (2, "a", day(1)))
    warehouse.refresh()
    assert_rows(
        versions(warehouse, "name"),
        (1, "A", day(1), day(2)),
        (1, "B", day(2), day(3)),
        (1, "C", day(3), None),
        (2, "A", day(1), None),
    )
    assert warehouse.gold("items").read().select("items_sk").distinct().count() == 4
    assert_rows(load_log(warehouse.silver("items")), (day(3), 2, 0, 1, 1, 2))


def test_retried_rebuild_defers_new_files_to_next_load(spark, warehouse):
    write_bronze_load(warehouse.bronze("items"), day(1), SCHEMA, (1, "a", day(1)))
    with pytest.raises(StreamingQueryException):
        Warehouse(spark, warehouse.root.path, [MISSPELT_ITEMS_SPEC]).rebuild()
    write_bronze_load(warehouse.bronze("items"), day(2), SCHEMA, (1, "b", day(1)))
    warehouse.rebuild()
    warehouse.refresh()
    assert_rows(warehouse.silver("items").read().select("name"), ("B",))
    assert_rows(
        versions(warehouse, "name"), (1, "A", day(1), day(2)), (1, "B", day(2), None)
    )


def test_gold_load_resumes_from_restored_silver(spark, folder, warehouse):
    bronze = warehouse.bronze("items")
    write_bronze_load(bronze, day(1), SCHEMA, (1, "a", day(1)), (2, "a", day(1)))
    write_bronze_load(bronze, day(2), SCHEMA, (1, "b", day(1)))
    warehouse.refresh()
    write_bronze_load(bronze, day(3), SCHEMA, (2, "c", day(1)))
    restored = Warehouse(
        spark, (folder / "new").path, [ITEMS_SPEC], bronze_paths={"items": bronze.path}
    )
    restored.refresh(with_gold=False)
    load_gold(restored.silver("items"), warehouse.gold("items").folder, "id")
    assert_rows(
        versions(warehouse, "name"),
        (1, "A", day(1), day(2)),
        (1, "B", day(2), None),
        (2, "A", day(1), day(3)),
        (2, "C", day(3), None),
    )


def test_silver_rebuild_backfills_intermediate_versions_in_gold(warehouse):
    bronze = warehouse.bronze("items")
    write_bronze_load(bronze, day(1), SCHEMA, (1, "a", day(1)))
    warehouse.refresh()
    initial_keys = to_multiset(versions(warehouse, "items_sk").drop(END))
    (warehouse.root / "silver").publish_as(warehouse.root / "out of reach")
    for load_day, name in ((2, "b"), (3, "c")):
        write_bronze_load(bronze, day(load_day), SCHEMA, (1, name, day(1)))
    warehouse.rebuild()
    warehouse.refresh()
    assert_rows(
        versions(warehouse), (1, day(1), day(2)), (1, day(2), day(3)), (1, day(3), None)
    )
    assert initial_keys < to_multiset(versions(warehouse, "items_sk").drop(END))


def test_rebuilds_missing_gold_when_silver_is_stale(warehouse):
    bronze = warehouse.bronze("items")
    write_bronze_load(bronze, day(1), SCHEMA, (1, "a", day(1)))
    warehouse.refresh(with_gold=False)
    write_bronze_load(bronze, day(2), SCHEMA, (1, "b", day(1)))
    warehouse.rebuild()
    assert_rows(
        versions(warehouse, "name"), (1, "A", day(1), day(2)), (1, "B", day(2), None)
    )
    write_bronze_load(bronze, day(3), SCHEMA, (1, "c", day(1)))
    warehouse.refresh()
    assert_rows(
        versions(warehouse), (1, day(1), day(2)), (1, day(2), day(3)), (1, day(3), None)
    )


def test_repair_closes_only_stale_open_versions(spark, folder):
    gold = HistoryTable(folder / "items", "id")
    validity_schema = f"{START} TIMESTAMP_NTZ, {END} TIMESTAMP_NTZ"
    rows = [
        (1, None, True, day(1), None),
        (2, None, False, day(3), day(4)),
        (3, None, True, day(5), None),
        (4, 7, True, day(1), None),
    ]
    invalid_df = create_df(
        spark,
        f"items_sk BIGINT, id INT, {IS_CURRENT} BOOLEAN, {validity_schema}",
        *rows,
    )
    gold.apply(with_change_type(invalid_df, INSERT))
    assert repair_gold(gold).updated == 1
    assert_rows(gold.read(), (1, None, False, day(1), day(3)), *rows[1:])
    assert repair_gold(gold).updated == 0


def test_audit_detects_version_inserted_outside_pipeline(warehouse):
    write_bronze_load(warehouse.bronze("items"), day(1), SCHEMA, (1, "a", day(1)))
    warehouse.refresh()
    gold = warehouse.gold("items")
    overrides = {
        "name": F.lit("other"),
        START: timestamp_literal(day(2)),
        END: timestamp_literal(day(3)),
    }
    gold.apply(with_change_type(gold.read().withColumns(overrides), INSERT))
    assert_rows(
        audit_history(warehouse).select("table_name", "violations"), *[("items", 1)] * 4
    )


def test_cli_loads_resets_and_reloads(spark, folder, small_data, capsys):
    def run_cli(*args):
        warehouse_args = ["--location", folder.path, "--catalog", "music"]
        cli.main([*warehouse_args, "--tables", "silthouse.music:TABLES", *args], spark)
        return capsys.readouterr().out

    assert "nothing new" not in run_cli("run", "--data-dir", small_data)
    users = to_multiset(spark.table("music_gold.dim_user"))
    run_cli("reset", "dim_user")
    assert run_cli("ingest", "--data-dir", small_data).count("nothing new") == 4
    for command in ("silver", "gold", "compact"):
        run_cli(command)
    assert to_multiset(spark.table("music_gold.dim_user")) == users != to_multiset([])
    assert run_cli("audit") == "history is sound\n"


def test_cli_reads_table_specs_from_json_file(spark, folder, small_data, capsys):
    config_path = Path(folder.path, "tables.json")
    table_config = {
        "name": "orders",
        "keys": "o_orderkey",
        "watermark": "o_orderdate",
        "mode": "upsert",
    }
    config_path.write_text(json.dumps([table_config]))
    source_args = ["--data-dir", small_data]
    for command in (["run", *source_args], ["retire", *source_args], ["recover"]):
        cli.main(
            ["--location", folder.path, "--tables", str(config_path), *command], spark
        )
    assert capsys.readouterr().out.endswith(
        "orders: 0 keys retired\nrestated: nothing\n"
    )
    gold = HistoryTable(folder / "gold" / "orders", "o_orderkey")
    assert (
        gold.current().count() == music.read_table(spark, small_data, "orders").count()
    )

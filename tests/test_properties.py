"""Property-based tests comparing set-based operators with row-by-row reference implementations."""

from hypothesis import given, settings
from hypothesis import strategies as st

from silthouse.operators import edits
from silthouse.operators.history import build_history
from silthouse.operators.numbering import (
    number_in_key_order,
    add_surrogate_keys,
    add_surrogate_keys_by_load,
)
from silthouse.operators.sessions import count_transitions
from tests.support import to_multiset, day, create_df

HYPOTHESIS_SETTINGS = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)
KEYS = st.sampled_from([None, 1, 2, 3])
TEXTS = st.sampled_from([None, "", "a", "b"])
COLUMN_NAMES = st.none() | st.lists(
    st.sampled_from(["a", "b", "A", "id", None]), max_size=3
)
STATEMENTS = st.tuples(
    st.sampled_from(["insert", "update", "other"]), COLUMN_NAMES, KEYS, TEXTS, TEXTS
)
DAYS = st.sampled_from([day(number) for number in range(1, 5)])
BIGINT_KEYS = st.integers(-(2**63), 2**63 - 1)


@HYPOTHESIS_SETTINGS
@given(script=st.lists(STATEMENTS, min_size=15, max_size=40))
def test_apply_script_matches_sequential_execution(spark, script):
    expected = {1: {"a": "x", "b": "y"}}
    for kind, set_columns, key, a, b in script:
        if kind == "insert" and key is not None:
            expected.setdefault(key, {"a": a, "b": b})
        elif kind == "update" and key in expected:
            expected[key] |= {
                column: value
                for column, value in (("a", a), ("b", b))
                if column in (set_columns or [])
            }

    schema = "id INT, a STRING, b STRING"
    target_df = create_df(spark, schema, (1, "x", "y"))
    statements_df = create_df(
        spark,
        f"edit_id BIGINT, edit_kind STRING, set_columns ARRAY<STRING>, {schema}",
        *[(edit_id, *statement) for edit_id, statement in enumerate(script, -3)],
    )
    validated_inserts_df = edits.validate_inserts(target_df, statements_df, ["id"])
    result_df = edits.apply_script(
        target_df, statements_df, validated_inserts_df, ["id"]
    )
    assert to_multiset(result_df) == to_multiset(
        (key, row["a"], row["b"]) for key, row in expected.items()
    )


@HYPOTHESIS_SETTINGS
@given(log=st.dictionaries(st.tuples(st.integers(1, 9), KEYS), TEXTS, min_size=10))
def test_build_history_matches_change_log_replay(spark, log):
    closed_versions, current = [], {}
    for (time, key), value in sorted(log.items(), key=lambda entry: entry[0][0]):
        if key in current and current[key][0] != value:
            old_value, start = current.pop(key)
            closed_versions.append((key, old_value, False, start, time))
        current.setdefault(key, (value, time))
    open_versions = [
        (key, value, True, start, None) for key, (value, start) in current.items()
    ]

    rows = [(key, value, time) for (time, key), value in log.items()]
    duplicated_df = create_df(spark, "id INT, value STRING, at INT", *rows, *rows)
    assert to_multiset(build_history(duplicated_df, ["id"], "at")) == to_multiset(
        closed_versions + open_versions
    )


@HYPOTHESIS_SETTINGS
@given(
    versions=st.sets(
        st.tuples(st.integers(1, 3), BIGINT_KEYS), min_size=20, max_size=80
    )
)
def test_row_numbers_match_global_sort_order(spark, versions):
    df = create_df(spark, "load INT, id BIGINT", *versions)
    expected = [
        (row_number, *version) for row_number, version in enumerate(sorted(versions), 1)
    ]
    assert to_multiset(number_in_key_order(df, "load", "id", "number")) == to_multiset(
        expected
    )


def test_surrogate_keys_are_unique_and_match_for_incremental_and_bulk_loads(spark):
    df = spark.range(30_000).selectExpr(
        "id DIV 20000 AS load", "string(id % 20000) AS key"
    )
    first_df = add_surrogate_keys(df.filter("load = 0"), ["key"], "sk", rows_before=0)
    second_df = add_surrogate_keys(
        df.filter("load = 1").repartition(3), ["key"], "sk", rows_before=20_000
    )
    bulk_rows = to_multiset(add_surrogate_keys_by_load(df, "load", ["key"], "sk"))
    assert bulk_rows == to_multiset(first_df.union(second_df))
    assert len({sk for sk, _, _ in bulk_rows}) == 30_000


@HYPOTHESIS_SETTINGS
@given(events=st.lists(st.tuples(KEYS, DAYS, TEXTS), min_size=25))
def test_transitions_are_counted_within_and_across_blocks(spark, events):
    indexed_events = [
        (time, index, key, state) for index, (key, time, state) in enumerate(events)
    ]
    transitions, last_state = [], {}
    for _, _, key, state in sorted(indexed_events):
        if key is not None and state is not None:
            transitions += (
                [(last_state[key], state)]
                if last_state.get(key, state) != state
                else []
            )
            last_state[key] = state

    events_df = create_df(
        spark, "at TIMESTAMP_NTZ, number INT, who INT, state STRING", *indexed_events
    )
    counts_df = count_transitions(events_df, "who", ["at", "number"], "state")
    assert to_multiset(counts_df) == to_multiset(
        (*transition, count) for transition, count in to_multiset(transitions).items()
    )

from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from silthouse.llm import stages
from tests.llm.corpus import create_documents_df, generate_text
from tests.support import assert_rows, to_multiset

CLEAN = generate_text(1, 120)
OTHER = generate_text(2, 120)
LONG = generate_text(3, 30_000)
EMPTY_DOCS = [(8, None), (9, "")]


def after(stage, spark, data_dir, rows):
    """Run a stage, check its schema and other columns, and return its (doc_id, text) multiset."""
    docs_df = create_documents_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    result_df = stage(spark, docs_df, data_dir)
    assert result_df.dtypes == docs_df.dtypes
    result_rows = result_df.collect()
    assert all(
        row.n_chars == (None if row.text is None else len(row.text))
        for row in result_rows
    )
    assert all(
        row[name] == name for row in result_rows for name in docs_df.columns[2:-1]
    )
    return to_multiset(row[:2] for row in result_rows)


def test_drops_only_low_quality_documents(spark, corpus_data, corpus_texts):
    clean_text = corpus_texts[0]
    low_quality = [
        (2, clean_text.replace(" ", "$$$ ")),
        (3, "too short"),
        (4, "again and " * 9000),
        *EMPTY_DOCS,
    ]
    expected = [(1, clean_text), (1, clean_text), (None, clean_text)]
    assert after(
        stages.drop_low_quality, spark, corpus_data, expected + low_quality
    ) == to_multiset(expected)


def test_deduplication_keeps_one_document_per_cluster(spark, corpus_data):
    expected = [
        (1, CLEAN),
        (4, LONG),
        (None, CLEAN),
        (None, None),
        *EMPTY_DOCS,
        (10, ""),
    ]
    duplicates = [
        (1, CLEAN),
        (2, CLEAN.replace("ba", "BA")),
        (3, f"{CLEAN} more"),
        (5, LONG[9:]),
    ]
    assert after(
        stages.drop_near_duplicates, spark, corpus_data, expected + duplicates
    ) == to_multiset(expected)


def test_repeated_passages_are_removed_at_character_boundaries(spark, corpus_data):
    unchanged = [(4, LONG), *EMPTY_DOCS]
    rows = [
        (1, f"{OTHER}é{CLEAN}é."),
        (None, f"a©{CLEAN}è!"),
        (3, CLEAN),
        (3, CLEAN),
        *unchanged,
    ]
    actual = after(stages.remove_repeated_passages, spark, corpus_data, rows)
    assert actual == to_multiset([(1, f"{OTHER}."), (None, "a!"), *unchanged])


def test_secrets_are_redacted_in_place(spark, corpus_data):
    # The password is fake test data.
    rows = [
        (None, f"{LONG} password: hunter2 end"),
        (2, CLEAN),
        (2, CLEAN),
        *EMPTY_DOCS,
    ]
    actual = after(stages.redact_secrets, spark, corpus_data, rows)
    assert actual == to_multiset([(None, f"{LONG} [REDACTED] end"), *rows[1:]])


def test_empty_texts_are_packed_as_eos_token(spark, corpus_data):
    packed_df = stages.pack_sequences(
        spark, create_documents_df(spark, [*EMPTY_DOCS, (None, "")]), corpus_data
    )
    assert_rows(
        packed_df.select("doc_id", "ids"),
        *[(doc_id, bytes(4)) for doc_id in (8, 9, None)],
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows(spark, small_data, name, stage):
    assert stage(spark, create_documents_df(spark, []), small_data).isEmpty()


def test_pipeline_packs_most_documents_without_duplicates(
    spark, corpus_data, corpus_texts
):
    pieces_df = corpus_pipeline.run(spark, corpus_data)
    packed_docs = (
        pieces_df.groupBy("doc_id", "doc_tokens").agg(F.sum("length")).collect()
    )
    assert all(num_tokens == length for _, num_tokens, length in packed_docs)
    assert len({corpus_texts[doc_id] for doc_id, _, _ in packed_docs}) == len(
        packed_docs
    )
    assert 0.6 < len(packed_docs) / len(corpus_texts) < 0.85


def test_failed_run_resumes_after_last_completed_stage(
    spark, small_data, corpus_data, folder, monkeypatch, capsys
):
    def run_pipeline(data_dir, condition):
        second_stage = Mock(
            side_effect=lambda _, docs_df, __: docs_df.filter(condition)
        )
        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [("first", first_stage), ("second", second_stage)],
        )
        corpus_pipeline.main([data_dir, folder.path], spark)

    first_stage = Mock(
        return_value=create_documents_df(spark, [(1, CLEAN), *EMPTY_DOCS])
    )
    with pytest.raises(Exception, match="planned stop"):
        run_pipeline(small_data, "assert_true(doc_id != 8, 'planned stop') IS NULL")
    assert [entry.name for entry in folder.glob("*")] == ["1_first", "run.json"]

    run_pipeline(small_data, "false")
    assert capsys.readouterr().out == "first: 3 rows\nsecond: 0 rows\n"
    assert first_stage.call_count == 1
    with pytest.raises(ValueError, match="another run"):
        run_pipeline(corpus_data, "true")

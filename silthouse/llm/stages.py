"""Corpus pipeline stages, each taking a Spark session, documents and a data directory.

All but the last return the input columns. A stage that changes a text also updates ``n_chars``;
all other values pass through unchanged, regardless of column name. Empty input produces empty
output.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silthouse.functions.comparison import quote_identifier
from silthouse.llm.jaccard import JaccardJoin, group_documents
from silthouse.llm.packing import PackingConfig, pack_documents, explode_pieces
from silthouse.llm.quality import assess_quality, fit_quality_model
from silthouse.llm.repeats import remove_repeats
from silthouse.llm.secret_scan import find_secrets, redact
from silthouse.llm.tasks import map_column
from silthouse.music import read_table
from silthouse.operators.latest import latest_per_key

PACKING_TOKENIZER = "byte_bpe_50k.json"


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents rejected by the base rules or a model trained on the labels in ``data_dir``.

    Null and empty texts are rejected. Duplicate rows are either all kept or all dropped.
    """
    training_tables = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return docs.filter(
        assess_quality("text", fit_quality_model(*training_tables))["kept"]
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster linked by 80% Jaccard similarity of five-word shingles.

    Rows with the same id are deduplicated. Texts without words and rows with a null id belong to
    no cluster and are kept.
    """
    clusters = group_documents(docs, JaccardJoin(width=5, percent=80))
    duplicate_ids = clusters.filter("doc_id != component_id").select("doc_id")
    retained = docs.filter("doc_id IS NOT NULL").join(
        duplicate_ids, "doc_id", "left_anti"
    )
    wrapped = retained.select(
        "doc_id", F.struct(*map(quote_identifier, docs.columns)).alias("row")
    )
    deduplicated = latest_per_key(wrapped, ["doc_id"]).select("row.*")
    return deduplicated.union(docs.filter("doc_id IS NULL"))


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove all repeated passages of 200 bytes or more, and any partial characters this leaves.

    Documents with no remaining text are dropped, including duplicate rows of at least that length.
    Null and empty texts pass through unchanged.
    """
    wrapped = docs.select(F.struct("*").alias("row"))
    trimmed = remove_repeats(
        wrapped, length=200, id_column="row.doc_id", text_column="row.text"
    )
    remaining_text = map_column(_decode_remaining_text, "string", "repeats", once=True)
    updates = trimmed.select("row", remaining_text.alias("text"))
    return _apply_text_updates(updates.filter("text IS DISTINCT FROM ''"), docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace every secret with a placeholder. All rows are kept, and null texts stay null."""
    text = F.col("text")
    df = docs.select(
        F.struct("*").alias("row"), redact(text, find_secrets(text)).alias("text")
    )
    return _apply_text_updates(df, docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences; see ``pack_documents``.

    Returns one row per piece of a sequence, with its token ``ids``.
    """
    pieces = explode_pieces(
        pack_documents(docs, PACKING_TOKENIZER, PackingConfig(length=1024, end_id=0))
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _decode_remaining_text(cuts: pa.Array) -> pa.Array:
    """Decode the remaining bytes of each text, returning null where nothing was removed."""

    def iter_segments(kept: bytes, removed: list[dict]) -> Iterator[bytes]:
        offset = previous_end = 0
        for span in removed:
            yield kept[offset : (offset := offset + span["start"] - previous_end)]
            previous_end = span["end"]
        yield kept[offset:]

    def decode_text(record: dict) -> str:
        # Decode segments separately, or two partial characters could combine into a new one.
        return "".join(
            segment.decode(errors="ignore") for segment in iter_segments(**record)
        )

    texts = [
        decode_text(record) if record["removed"] else None
        for record in cuts.to_pylist()
    ]
    return pa.array(texts, pa.string())


def _apply_text_updates(df: DataFrame, columns: list[str]) -> DataFrame:
    """Flatten the ``row`` struct, updating ``text`` and ``n_chars`` where the text changed."""
    updates = {"text": F.col("text"), "n_chars": F.length("text")}
    is_changed = F.col("text") != F.col("row.text")

    def resolve_column(name: str) -> Column:
        original = F.col("row")[name]
        if name not in updates:
            return original
        data_type = df.schema["row"].dataType[name].dataType
        return F.when(is_changed, updates[name].cast(data_type)).otherwise(original)

    return df.select([resolve_column(name).alias(name) for name in columns])

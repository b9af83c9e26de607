"""Exact BM25 top-k search over an inverted index that is sharded by document.

Each task indexes the documents it reads, so frequent terms do not cause skew. Shards are searched
using corpus-wide document frequencies and mean length. A document's score is therefore independent
of its shard, and merging the per-shard top-k results gives the exact global top-k.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silthouse.llm.tasks import map_column, map_partitions, release_memory, workspace
from silthouse.llm.texts import (
    TextParts,
    list_array,
    sizes_to_offsets,
    run_starts,
    split_words,
)
from silthouse.llm.wand import Bm25, PostingLists, TopK
from silthouse.operators.latest import top_per_group
from silthouse.operators.star import join_dimension
from silthouse.session import materialize, materialize_measured
from silthouse.sources.folders import Folder

SHARD_TEXT_BYTES = 14 * 2**20
# Each task holds one query block in memory and searches a stripe (group) of shards one at a time.
TERMS_PER_QUERY_BLOCK = 1_000_000
SHARDS_PER_STRIPE = 32

_TERM_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]+"
_SHARD_SCHEMA = (
    "n_docs LONG, n_terms LONG, doc_ids ARRAY<LONG>, lengths ARRAY<INT>, "
    "terms ARRAY<STRING>, sizes ARRAY<INT>, docs BINARY, counts BINARY"
)
_POSTING_DTYPE = np.dtype("<u4")


@dataclass(frozen=True)
class Index:
    """An inverted index stored as a Parquet table with one row per shard."""

    shards: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Index":
        return cls(spark.read.schema(_SHARD_SCHEMA).parquet(path))

    def document_frequencies(self) -> DataFrame:
        """Return each ``term`` with the number of ``docs`` that contain it."""
        per_shard = self.shards.select(F.inline(F.arrays_zip("terms", "sizes"))).toDF(
            "term", "docs"
        )
        return per_shard.groupBy("term").agg(F.sum("docs").alias("docs"))


def build_index(
    docs: DataFrame,
    path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_bytes: int = SHARD_TEXT_BYTES,
) -> Index:
    """Build a full-text index in a new directory.

    Terms are lowercased runs of letters, marks and digits. A null or empty text is indexed as a
    zero-length document that matches no query. Duplicate rows count as separate documents. Rows
    with a null id are dropped because they could not be identified in results. Other columns are
    not read, and empty input produces an empty index.
    """
    build = partial(_build_shards, shard_bytes=shard_bytes)
    texts = _select_texts(docs, id_column, text_column)
    writer = map_partitions(
        texts, build, _SHARD_SCHEMA, batch_bytes=shard_bytes // 8
    ).write
    # Rows are large, so the writer must check the row group size after every row.
    for bound in ("min", "max"):
        writer.option(f"parquet.page.size.row.check.{bound}", 1)
    with workspace(docs.sparkSession):
        writer.option("parquet.block.size", shard_bytes // 2).parquet(path)
    return Index.read(docs.sparkSession, path)


def search(
    index: Index,
    queries: DataFrame,
    k: int = 10,
    scoring: Bm25 = Bm25(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_terms: int = TERMS_PER_QUERY_BLOCK,
) -> DataFrame:
    """Return the top ``k`` hits per query: ``query_id``, 1-based ``rank``, ``doc_id``, ``score``.

    A query consists of the distinct terms in its full text. A term that occurs in ``n`` of ``N``
    documents has the IDF weight ``ln(1 + (N - n + 0.5) / (n + 0.5))``. Scores are rounded to six
    decimals, and ties are broken by ascending document id. A hit must share a term with the query,
    so null or empty queries return nothing. Rows with the same id are merged into one query, and
    rows with a null id are dropped.
    """
    if k < 1:
        raise ValueError(f"k must be positive: {k}")
    spark = queries.sparkSession
    totals = [F.zeroifnull(F.sum(name)) for name in ("n_docs", "n_terms")]
    num_shards, num_docs, num_terms = index.shards.agg(F.count("*"), *totals).first()
    with workspace(spark) as scratch:
        weighted = _weight_query_terms(
            _select_texts(queries, id_column, text_column), index, num_docs, scratch
        )
        weighted, metrics = materialize_measured(
            weighted, scratch, terms=F.sum(F.size("terms"))
        )
        num_blocks = math.ceil((metrics["terms"] or 1) / block_terms)
        min_stripes = min(
            num_shards, math.ceil(spark.sparkContext.defaultParallelism / num_blocks)
        )
        num_stripes = max(1, min_stripes, math.ceil(num_shards / SHARDS_PER_STRIPE))
        search_stripe = partial(
            _search_stripe,
            k=k,
            scoring=scoring,
            mean_length=num_terms / max(num_docs, 1),
        )
        partitioned = _partition_by_block_and_stripe(
            weighted, num_blocks, index.shards, num_stripes
        )
        hits = map_partitions(
            partitioned, search_stripe, "query_id LONG, doc_id LONG, score DOUBLE"
        )
        top_hits = top_per_group(
            hits, ["query_id"], [F.desc("score"), F.asc("doc_id")], k, "rank"
        )
        return materialize(top_hits.select("query_id", "rank", "doc_id", "score"))


def _select_texts(df: DataFrame, id_column: str, text_column: str) -> DataFrame:
    texts = df.select(F.col(id_column).cast("long"), F.make_valid_utf8(text_column))
    return texts.toDF("id", "text").filter("id IS NOT NULL")


def _tokenize(column: pa.Array) -> TextParts:
    """Tokenize texts into terms, running the expensive steps only once per distinct word."""
    words = split_words(column)
    terms = TextParts.of(
        pc.split_pattern_regex(pc.utf8_lower(words.vocabulary), _TERM_SEPARATOR_PATTERN)
    )
    word_terms = list_array(sizes_to_offsets(terms.count()), terms.codes).take(
        words.codes
    )
    rows = np.repeat(words.rows, word_terms.value_lengths().to_numpy())
    return TextParts(terms.vocabulary, word_terms.values.to_numpy(), rows, len(column))


def _term_lists(column: pa.Array) -> pa.Array:
    terms = _tokenize(column)
    first_indices = np.unique(terms.rows << 32 | terms.codes, return_index=True)[1]
    return list_array(
        sizes_to_offsets(terms.count(first_indices)),
        terms.vocabulary.take(terms.codes[first_indices]),
    )


def _build_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[dict]:
    pending = []
    for batch in batches:
        pending.append(batch)
        if sum(part.nbytes for part in pending) >= shard_bytes:
            yield _build_shard(pa.concat_batches(pending))
            pending = []
    if pending:
        yield _build_shard(pa.concat_batches(pending))


def _build_shard(batch: pa.RecordBatch) -> dict:
    terms = _tokenize(batch["text"])
    release_memory()
    # Cluster documents by their most common term and by length to keep block-max scores low.
    lengths = terms.count()
    max_term_freqs = np.zeros(len(batch), np.int64)
    np.maximum.at(max_term_freqs, terms.rows, np.bincount(terms.codes)[terms.codes])
    order = np.lexsort((lengths, max_term_freqs))
    term_doc_pairs = np.argsort(order)[terms.rows]
    term_doc_pairs |= np.left_shift(terms.codes, 32, dtype=np.int64)
    term_doc_pairs.sort()
    starts = run_starts(term_doc_pairs)
    postings = term_doc_pairs[starts]
    counts = np.diff(starts, append=len(term_doc_pairs))
    sizes = np.bincount(postings >> 32, minlength=len(terms.vocabulary))
    return {
        "n_docs": [len(batch)],
        "n_terms": [len(term_doc_pairs)],
        "doc_ids": [batch["id"].to_numpy()[order]],
        "lengths": [lengths[order].astype(np.int32)],
        "terms": list_array([0, len(terms.vocabulary)], terms.vocabulary),
        "sizes": [sizes.astype(np.int32)],
        "docs": [postings.astype(_POSTING_DTYPE).tobytes()],
        "counts": [counts.astype(_POSTING_DTYPE).tobytes()],
    }


def _weight_query_terms(
    queries: DataFrame, index: Index, num_docs: int, scratch: Folder
) -> DataFrame:
    """Return one row per query with its ``terms`` found in the index and their IDF ``weights``."""
    tokenized = queries.select(
        "id", map_column(_term_lists, "array<string>", "text").alias("terms")
    )
    query_terms = tokenized.select(
        F.col("id").alias("query_id"), F.explode_outer("terms").alias("term")
    )
    query_terms = materialize(query_terms, scratch)
    doc_freqs = index.document_frequencies().join(
        query_terms.select("term").distinct(), "term"
    )
    idf = F.log1p((num_docs - F.col("docs") + 0.5) / (F.col("docs") + 0.5))
    weights = materialize(doc_freqs.select("term", idf.alias("weight")), scratch)
    return (
        join_dimension(query_terms, weights, "term", "inner")
        .groupBy("query_id")
        .agg(F.sort_array(F.collect_set(F.struct("term", "weight"))).alias("all"))
        .selectExpr("query_id", "all.term AS terms", "all.weight AS weights")
    )


def _partition_by_block_and_stripe(
    queries: DataFrame, num_blocks: int, shards: DataFrame, num_stripes: int
) -> DataFrame:
    """Create one partition per (query block, shard stripe) pair, with query rows sorted first."""
    stripe = F.pmod(F.xxhash64(F.get("doc_ids", 0)), F.lit(num_stripes))
    block = F.pmod(F.xxhash64("query_id"), F.lit(num_blocks))
    queries = queries.withColumn(
        "stripe", F.explode(F.sequence(F.lit(0), F.lit(num_stripes - 1)))
    )
    shards = shards.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )
    combined = queries.withColumn("block", block).unionByName(
        shards.withColumn("stripe", stripe), allowMissingColumns=True
    )
    partition_id = (F.col("block") * num_stripes + F.col("stripe")).cast("int")
    return combined.repartitionById(
        num_blocks * num_stripes, partition_id
    ).sortWithinPartitions(F.isnull("query_id"))


def _search_stripe(
    batches: Iterator[pa.RecordBatch], k: int, scoring: Bm25, mean_length: float
) -> Iterator[dict]:
    query_batches, block = [], None
    for batch in batches:
        first_shard_row = len(batch) - batch["query_id"].null_count
        if first_shard_row:
            query_batches.append(
                batch.select(["query_id", "terms", "weights"]).drop_null()
            )
        for row in range(first_shard_row, len(batch) if query_batches else 0):
            block = block or _QueryBlock(pa.concat_batches(query_batches), k)
            block.search(
                batch["terms"][row].values,
                _load_posting_lists(batch, row, scoring, mean_length),
            )
    if block:
        yield block.hits()


def _load_posting_lists(
    shards: pa.RecordBatch, row: int, scoring: Bm25, mean_length: float
) -> PostingLists:
    doc_ids, lengths, sizes = (
        shards[name][row].values.to_numpy() for name in ("doc_ids", "lengths", "sizes")
    )
    docs, counts = (
        np.frombuffer(shards[name][row].as_buffer(), _POSTING_DTYPE)
        for name in ("docs", "counts")
    )
    impacts = scoring.impacts(counts, lengths[docs] / mean_length)
    return PostingLists(doc_ids, sizes.astype(np.int64), docs.astype(np.int64), impacts)


class _QueryBlock:
    """A block of queries and their running top-k hits, whose scores prune later shard searches."""

    def __init__(self, queries: pa.RecordBatch, k: int):
        self.ids = queries["query_id"].to_numpy()
        self.terms = queries["terms"].flatten().dictionary_encode()
        self.weights = queries["weights"].flatten().to_numpy()
        self.bounds = sizes_to_offsets(queries["terms"].value_lengths().to_numpy())
        self.tops = [TopK(k) for _ in self.ids]

    def search(self, vocabulary: pa.Array, posting_lists: PostingLists) -> None:
        vocab_indices = (
            pc.index_in(self.terms.dictionary, vocabulary).fill_null(-1).to_numpy()
        )
        term_ids = vocab_indices[self.terms.indices.to_numpy()].astype(np.int64)
        in_shard = term_ids >= 0
        term_ids = term_ids[in_shard]
        weights = self.weights[in_shard]
        bounds = sizes_to_offsets(in_shard)[self.bounds]
        for top_k, start, end in zip(self.tops, bounds[:-1], bounds[1:], strict=True):
            posting_lists.search(term_ids[start:end], weights[start:end], top_k)

    def hits(self) -> dict:
        return {
            "query_id": np.repeat(self.ids, [len(top_k.scores) for top_k in self.tops]),
            "doc_id": np.concatenate([top_k.doc_ids for top_k in self.tops]),
            "score": np.concatenate([top_k.scores for top_k in self.tops]),
        }

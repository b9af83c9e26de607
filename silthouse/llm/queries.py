"""Queries that run each operator on a full table in a data directory and return a compact report.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality) and ``pages`` (page_id, url, html). Texts and token ids are reported as digests.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silthouse.llm import search, stages, warc
from silthouse.llm.bpe import BytePairCodec
from silthouse.llm.jaccard import JaccardJoin, link_documents
from silthouse.llm.quality import assess_quality, fit_quality_model
from silthouse.llm.repeats import remove_repeats
from silthouse.llm.secret_scan import SECRET_PATTERNS, find_secrets
from silthouse.llm.sharding import assign_shards
from silthouse.llm.url_filter import (
    ALLOW,
    BLOCK,
    find_hosts_with_words,
    apply_url_rules,
)
from silthouse.music import read_table
from silthouse.session import shared_folder

# Crawl rules as (host, path, verdict), followed by the hostname keyword blocklist.
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)
BLOCKED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)

ENCODING_RANKS = "byte_bpe_multi_50k.tiktoken"


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its longest matching rule, falling back to hostname keywords."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    rules = spark.createDataFrame(URL_RULES, "host STRING, path STRING, verdict STRING")
    verdicts = apply_url_rules(
        pages, rules, find_hosts_with_words(pages, BLOCKED_HOST_WORDS)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def document_shards(
    spark: SparkSession, data_dir: str, num_shards: int = 24
) -> DataFrame:
    """Partition documents by language, source and length into shards of similar byte size."""
    docs = read_table(spark, data_dir, "documents")
    return assign_shards(docs, ["lang", "source", "n_chars"], num_shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's statistics and whether it passes the base rules and trained model."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    metrics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    report_columns = [
        f"quality.{name}" for name in (*metrics, "base_failed", "kept", "score")
    ]
    assessed = docs.select("doc_id", assess_quality("text", model).alias("quality"))
    return assessed.select("doc_id", *report_columns)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files and report the records read back. Corrupt records raise."""
    path = (shared_folder(spark).temporary() / "archives").path
    warc.write_archives(read_table(spark, data_dir, "pages"), path, datetime.now(UTC))
    fields = F.col("fields")
    error = F.raise_error(F.concat_ws(": ", "path", "damage"))
    record_type = F.when(F.isnull("damage"), fields["warc-type"]).otherwise(error)
    header_size = F.regexp_extract("http_head", r"Content-Length: (\d+)", 1).cast(
        "long"
    )
    header_digest = F.substring_index(fields["warc-payload-digest"], ":", -1)
    is_revisit = record_type == warc.REVISIT
    return warc.scan_archives(spark, path).select(
        fields["page-id"].cast("long").alias("page_id"),
        F.when(is_revisit, header_size)
        .otherwise(F.length("payload"))
        .alias("payload_bytes"),
        F.when(is_revisit, header_digest)
        .otherwise(F.sha2("payload", 256))
        .alias("payload_digest"),
        record_type.alias("record_type"),
        fields["refers-to-page-id"].cast("long").alias("refers_to"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets: counts and a digest for known patterns, plus all spans."""
    kinds = [pattern.kind for pattern in SECRET_PATTERNS]

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", find_secrets("text").alias("found")).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ],
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and report the position of each chunk."""
    docs = read_table(spark, data_dir, "documents")
    return stages.pack_sequences(spark, docs, data_dir).drop("ids")


def similar_documents(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top-k BM25 matches in the corpus for each document with an id divisible by 100."""
    docs = read_table(spark, data_dir, "documents")
    with shared_folder(spark).draft() as scratch:
        index = search.build_index(docs, (scratch / "index").path)
        return search.search(index, docs.filter("doc_id % 100 = 0"), k)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each text, and report digests of the token ids and the decoded text."""
    codec = BytePairCodec(spark, ENCODING_RANKS)
    docs = read_table(spark, data_dir, "documents")
    return codec.round_trip(docs).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by linking pairs with Jaccard similarity >= 85% over 4-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return link_documents(docs, JaccardJoin(width=4, percent=85))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes and summarize the result per document."""
    deduplicated = remove_repeats(read_table(spark, data_dir, "documents"), length=200)
    num_bytes = F.zeroifnull(F.octet_length("text")).cast("long")
    return deduplicated.select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - F.length("repeats.kept")).alias("n_removed"),
        F.size("repeats.removed").cast("long").alias("n_spans"),
        F.sha2("repeats.kept", 256).alias("kept_sha256"),
    )

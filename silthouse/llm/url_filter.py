"""Match URLs against allowlists and blocklists of any size, without joining pages to the lists.

Each URL has a few candidate keys: its host suffixes combined with its path prefixes, in the shapes
the lists use. The keys of all URLs form the universe of a Bloom filter cascade, which then gives an
exact membership test for them. Pages are only scanned, so skewed hosts add no extra cost.
"""

import math
import re
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silthouse.llm.bloom import BloomFilterCascade, build_cascade
from silthouse.llm.tasks import map_column, workspace
from silthouse.llm.texts import list_array, sizes_to_offsets
from silthouse.session import materialize, materialize_measured

ALLOW, BLOCK, _DOMAIN = "allow", "block", "domain"

# A cascade takes under five bytes per listed key, so this limits a broadcast to about 100 MB.
MAX_KEYS_PER_CASCADE = 20_000_000


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased.

    Returns an empty string if there is no ``://``.
    """
    return _lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def find_hosts_with_words(
    pages: DataFrame, words: Sequence[str], url_column: str = "url"
) -> DataFrame:
    """Return each distinct ``host`` that contains any of the words, delimited by dots or hyphens."""
    pattern = f"(^|[.-])({'|'.join(map(re.escape, words))})([.-]|$)"
    hosts = pages.select(url_host(F.col(url_column)).alias("host"))
    return hosts.filter(F.col("host").rlike(pattern)).distinct()


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    blocked_domains: DataFrame | None = None,
    url_column: str = "url",
    max_keys: int = MAX_KEYS_PER_CASCADE,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` columns, replacing any with those names.

    A rule matches its host and all subdomains if the URL's path starts with the rule's path. The
    longest rule takes precedence, and ties go to block. If none matches, ``rule`` is null and the
    page is allowed unless it is in a blocked domain. A null URL or one without ``://`` has an empty
    host and path and is allowed. Duplicate rows are each evaluated, URLs are not truncated, and
    empty tables or lists are supported. ``pages`` is read more than once and must not change
    between reads.

    Args:
        rules: Columns ``host``, ``path`` (null matches any) and ``verdict``. A rule is ignored if
            it has no host, a path not starting with ``/``, or a verdict other than allow or block.
        blocked_domains: Domains to block, in a ``host`` column.
        max_keys: Longer lists are split into chunks, each requiring a pass over the pages.
    """
    spark, url = pages.sparkSession, F.col(url_column)
    no_keys = F.array().cast("array<string>")
    annotated = pages.withColumns(
        {"host": url_host(url), "path": url_path(url), "rule": no_keys}
    )
    with workspace(spark) as scratch:
        entries = _build_rule_entries(rules, blocked_domains)
        entries, stats = materialize_measured(entries, scratch, keys=F.count("*"))
        num_chunks = math.ceil(stats["keys"] / max_keys)
        for chunk_index in range(num_chunks):
            annotated = materialize(annotated) if chunk_index else annotated
            chunk = entries.filter(
                F.pmod(F.xxhash64("key"), F.lit(num_chunks)) == chunk_index
            )
            keys = _candidate_keys(chunk)
            universe = annotated.select(F.explode(keys).alias("key"))
            cascade = build_cascade(chunk.select("key"), universe, scratch)
            matched_keys = _filter_listed_keys(
                keys, spark.sparkContext.broadcast(cascade)
            )
            annotated = annotated.withColumn("rule", F.concat("rule", matched_keys))
    annotated = annotated.withColumn(
        "rule", F.array_max(F.transform("rule", _precedence))
    )
    verdict = F.when(F.col("rule.kind") != ALLOW, BLOCK).otherwise(ALLOW)
    return annotated.withColumns({"rule": F.col("rule.name"), "verdict": verdict})


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _build_rule_entries(
    rules: DataFrame, blocked_domains: DataFrame | None
) -> DataFrame:
    """Convert rules and blocked domains to keys such as ``block net/``, each with its shape."""
    entries = rules.filter(F.col("verdict").isin(ALLOW, BLOCK)).select(
        F.col("verdict").alias("kind"),
        "host",
        F.coalesce("path", F.lit("")).alias("path"),
    )
    if blocked_domains is not None:
        entries = entries.union(
            blocked_domains.select(F.lit(_DOMAIN), "host", F.lit(""))
        )
    valid = entries.filter(
        "host != '' AND host NOT LIKE '%/%' AND (path = '' OR path LIKE '/%')"
    )
    return valid.select(
        F.concat("kind", F.lit(" "), _lower_ascii(F.col("host")), "path").alias("key"),
        "kind",
        F.size(F.split("host", r"\.")).alias("labels"),
        F.length("path").alias("length"),
    ).distinct()


def _candidate_keys(entries: DataFrame) -> Column:
    """Build a page's lookup keys, one per entry shape (kind, host label count and path length)."""
    shapes = entries.select("kind", "labels", "length").distinct().collect()
    structs = ", ".join(
        f"struct('{kind}', {labels}, {length})" for kind, labels, length in shapes
    )
    shapes = F.expr(f"array({structs})").cast(
        "array<struct<kind:string,labels:int,length:int>>"
    )
    labels = F.split("host", r"\.")
    path = F.col("path")

    def is_applicable(shape: Column) -> Column:
        return (shape["labels"] <= F.size(labels)) & (shape["length"] <= F.length(path))

    def build_key(shape: Column) -> Column:
        domain = F.array_join(F.slice(labels, -shape["labels"], shape["labels"]), ".")
        return F.concat(
            shape["kind"], F.lit(" "), domain, F.left(path, shape["length"])
        )

    return F.transform(F.filter(shapes, is_applicable), build_key)


def _filter_listed_keys(keys: Column, cascade: Broadcast[BloomFilterCascade]) -> Column:
    def filter_batch(lists: pa.Array) -> pa.Array:
        flat = lists.flatten()
        mask = cascade.value.contains(flat)
        offsets = sizes_to_offsets(lists.value_lengths().to_numpy())
        return list_array(sizes_to_offsets(mask)[offsets], flat.filter(mask))

    return map_column(filter_batch, "array<string>", keys)


def _precedence(key: Column) -> Column:
    """Convert a matched key to a sortable struct whose maximum is the highest-precedence rule."""
    kind = F.substring_index(key, " ", 1)
    name = F.when(kind != _DOMAIN, F.substr(key, F.length(kind) + 2))
    return F.struct(
        F.length(name).alias("length"), kind.alias("kind"), name.alias("name")
    )

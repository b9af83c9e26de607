"""An exact Jaccard self-join on word n-grams, using vertical partitioning (Rong et al., 2017).

The global n-gram ordering is partitioned into fragments, and each document's set is split the same
way. Overlaps are counted per fragment and then summed per pair. Four lossless steps first reduce
the number of candidate pairs:

1. Deduplicate documents with identical sets.
2. Prune sets with too many unique n-grams (found in no other document) to reach the threshold.
3. Merge similar sets that differ only in unique n-grams, such as those from a serial number.
4. Group sets that share one of their rarest n-grams, as all similar sets do (prefix filtering).

Large groups are split into blocks, and each pair of blocks forms a tile, so task size is
independent of group size. A tile outputs link counts and a spanning forest, never a row per pair.
Counting every link is still quadratic in the size of a group after deduplication. Finding only the
connected components is not, because sets that are already connected need not be compared.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from silthouse.llm.shingles import shingle_sets
from silthouse.llm.tasks import map_partitions, workspace
from silthouse.operators.graph import connected_components
from silthouse.operators.skew import broadcast_if_small
from silthouse.operators.star import join_dimension
from silthouse.session import materialize, materialize_measured
from silthouse.sources.folders import Folder

_TILE_KEYS = ["leader", "row", "column"]
# Each block is paired with blocks ``lowest`` to ``highest`` of its group. This must be symmetric.
_BLOCK_KEYS = ["leader", "block", "lowest", "highest"]
# Overlaps are a matrix product, computed in chunks of this many shingles regardless of text length.
_MATRIX_COLUMNS = 2**13


@dataclass(frozen=True)
class JaccardJoin:
    """Configuration for the Jaccard self-join.

    Two texts are linked if their sets of ``width``-word shingles have a Jaccard similarity of at
    least ``percent`` percent. The other settings only partition the work and never affect results.
    """

    width: int = 5
    percent: int = 80
    fragments: int = 10
    block_sets: int = 256
    block_shingles: int = 250_000
    near_blocks: int = 4

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the threshold lies between 1 and 100"
            )

    def min_overlap(self) -> Column:
        """Return the minimum overlap a set of ``size`` shingles needs to reach the threshold."""
        return F.expr(f"(size * {self.percent} + 99) div 100")

    def screening_fragments(self) -> int:
        """Return how many fragments cover twice the unique shingles a linked set can have."""
        return min(
            self.fragments, math.ceil(self.fragments * (100 - self.percent) / 50) or 1
        )

    def blocks_for(self, sets: Column, shingles: Column) -> Column:
        """Return the number of blocks needed for the given set count and total shingle count."""
        fractional_blocks = F.greatest(
            sets / self.block_sets, shingles / self.block_shingles
        )
        return F.least(F.ceil(fractional_blocks), sets)


def link_documents(
    docs: DataFrame,
    join: JaccardJoin = JaccardJoin(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster near-duplicate documents and count each document's links.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links``.
    ``component_id`` is the smallest id in the connected component, and ``n_links`` counts directly
    linked documents, including exact duplicates. The threshold is inclusive.

    Texts are compared in full, and a null or wordless text has no links. Rows with the same id are
    treated as one document; if their texts differ, one is chosen deterministically. Rows with a
    null id are dropped. Other columns are not read, and empty input returns no rows.
    """
    return _self_join(docs, join, id_column, text_column, _components_with_link_counts)


def group_documents(
    docs: DataFrame,
    join: JaccardJoin = JaccardJoin(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the same rows as ``link_documents``, including edge cases, without ``n_links``.

    Each block of a large group is first compared only with the ``near_blocks`` blocks on either
    side, which connects most of a near-duplicate cluster. Only the remaining sets are then compared
    with the whole group. The cost per cluster is therefore linear in its size, however its members
    differ, and no component is split.
    """
    return _self_join(
        docs, join, id_column, text_column, _components_without_link_counts
    ).drop("n_links")


def _self_join(
    docs: DataFrame,
    join: JaccardJoin,
    id_column: str,
    text_column: str,
    find_components: Callable[[DataFrame, DataFrame, JaccardJoin, Folder], DataFrame],
) -> DataFrame:
    texts = docs.select(F.col(id_column).cast("long"), F.col(text_column)).toDF(
        "doc_id", "text"
    )
    texts = texts.filter("doc_id IS NOT NULL")
    with workspace(docs.sparkSession) as scratch:
        documents = _prefilter_documents(texts, join, scratch)
        sets = _build_candidate_sets(texts, documents, join, scratch)
        nodes = _merge_equivalent_nodes(
            _compute_prefixes(sets, join, scratch), join, scratch
        )
        members = materialize(
            _assign_blocks(nodes.filter("node = twin"), join, scratch), scratch
        )
        components = find_components(members, sets, join, scratch)
        node_results = join_dimension(
            nodes.drop("prefix"), components, "twin"
        ).selectExpr(
            "node", "nvl(group, twin) AS component", "nvl(links, 0) + copies AS similar"
        )
        result = join_dimension(
            documents, materialize(node_results, scratch), "node"
        ).selectExpr(
            "doc_id",
            "size AS n_shingles",
            "nvl(component, node) AS component_id",
            "nvl(similar, copies) - 1 AS n_links",
        )
        return materialize(result)


def _prefilter_documents(
    texts: DataFrame, join: JaccardJoin, scratch: Folder
) -> DataFrame:
    """Identify duplicate shingle sets and flag the documents that could reach the threshold.

    Returns each document's set ``size``, the representative ``node`` and number of ``copies`` of
    that set, and a ``may_link`` flag.
    """
    sets = shingle_sets("text", join.width, join.fragments, join.screening_fragments())
    with scratch.draft() as temp_folder:
        shingled = texts.select("doc_id", sets.alias("set")).select("doc_id", "set.*")
        shingled = materialize(shingled, temp_folder)
        unique_counts = (
            shingled.select("doc_id", F.explode_outer("segments").alias("segment"))
            .select("doc_id", F.explode("segment").alias("shingle"))
            .groupBy("shingle")
            .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("holders"))
            .filter("holders = 1")
            .groupBy("doc_id")
            .agg(F.count("*").alias("lone"))
        )
        deduplicated = shingled.groupBy("doc_id").agg(
            F.max(F.struct("size", "digest")).alias("set"), F.count("*").alias("texts")
        )
        max_overlap = F.col("size") - F.zeroifnull(
            F.when(F.col("texts") == 1, F.col("lone"))
        )
        documents = deduplicated.join(unique_counts, "doc_id", "left").select(
            "*", "set.*"
        )
        may_link = (F.col("size") > 0) & (max_overlap >= join.min_overlap())
        documents = documents.select(
            "doc_id", "size", "digest", may_link.alias("may_link")
        )
        documents = materialize(documents, temp_folder)
        duplicates = documents.filter("size > 0").groupBy("digest")
        duplicates = duplicates.agg(
            F.min("doc_id").alias("node"), F.count("*").alias("copies")
        )
        duplicates = materialize(duplicates.filter("copies > 1"), temp_folder)
        defaults = {
            "node": F.coalesce("node", "doc_id"),
            "copies": F.coalesce("copies", F.lit(1)),
        }
        return materialize(
            join_dimension(documents, duplicates, "digest").withColumns(defaults),
            scratch,
        )


def _build_candidate_sets(
    texts: DataFrame, documents: DataFrame, join: JaccardJoin, scratch: Folder
) -> DataFrame:
    """Return each candidate's full shingle set: ``node``, ``size``, ``copies`` and ``segments``."""
    nodes = documents.filter("may_link AND doc_id = node").select(
        "doc_id", "digest", "copies"
    )
    nodes, metrics = materialize_measured(nodes, scratch, nodes=F.count("*"))
    candidate_ids = broadcast_if_small(nodes.select("doc_id"), metrics["nodes"])
    candidates = texts.join(candidate_ids, "doc_id", "left_semi")
    sets = candidates.select(
        "doc_id", shingle_sets("text", join.width, join.fragments).alias("set")
    )
    with scratch.draft() as temp_folder:
        sets = materialize(sets.select("doc_id", "set.*"), temp_folder).join(
            nodes, ["doc_id", "digest"]
        )
        is_first = (
            F.row_number().over(Window.partitionBy("doc_id", "digest").orderBy("size"))
            == 1
        )
        sets = sets.withColumn("once", is_first).filter("once")
        return materialize(
            sets.selectExpr("doc_id AS node", "size", "copies", "segments"), scratch
        )


def _compute_prefixes(sets: DataFrame, join: JaccardJoin, scratch: Folder) -> DataFrame:
    """Compute each node's number of ``shared`` shingles and their ``signature`` and ``prefix``.

    The prefix holds the rarest shared shingles: all except the ``min_overlap - 1`` most frequent,
    which are too few to reach the threshold on their own.
    """
    node_columns = ["node", "size", "copies"]
    postings = sets.select(*node_columns, F.explode_outer("segments").alias("segment"))
    postings = postings.select(*node_columns, F.explode("segment").alias("shingle"))
    shared_shingles = materialize(
        postings.groupBy("shingle").count().filter("count > 1"), scratch
    )
    rank = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
    )
    in_prefix = F.col("rank") >= join.min_overlap()
    prefixes = (
        join_dimension(postings, shared_shingles, "shingle", "inner")
        .withColumn("rank", rank)
        .groupBy(node_columns)
        .agg(
            F.count("*").alias("shared"),
            F.expr(
                "array(size, bit_xor(shingle), bit_xor(xxhash64(shingle))) AS signature"
            ),
            F.collect_list(F.when(in_prefix, F.col("shingle"))).alias("prefix"),
        )
    )
    return materialize(prefixes.filter(F.col("shared") >= join.min_overlap()), scratch)


def _merge_equivalent_nodes(
    nodes: DataFrame, join: JaccardJoin, scratch: Folder
) -> DataFrame:
    """Map each node to a representative (``twin``) and sum ``copies`` per representative.

    Sets with the same size and the same shared shingles are equally similar to every other set. If
    they also link to each other, they can be treated as duplicates.
    """
    representatives = (
        nodes.filter(f"100 * shared >= {join.percent} * (2 * size - shared)")
        .groupBy("signature")
        .agg(
            F.expr("min(node) AS twin"),
            F.expr("sum(copies) AS total"),
            F.expr("count(*) AS n"),
        )
        .filter("n > 1")
    )
    merged = join_dimension(
        nodes, materialize(representatives, scratch), "signature"
    ).selectExpr(
        "node",
        "size",
        "prefix",
        "nvl(twin, node) AS twin",
        "nvl(total, copies) AS copies",
    )
    return materialize(merged, scratch)


def _assign_blocks(nodes: DataFrame, join: JaccardJoin, scratch: Folder) -> DataFrame:
    """Return one row per node and group, with its ``block`` and the group's number of ``blocks``.

    Nodes that share a prefix shingle are grouped under their smallest node id, the ``leader``, so
    co-occurring shingles form a single group. A pair can still appear in several groups. It is
    counted only in the first, where the two nodes have no ``earlier`` leader in common.
    """
    prefixes = nodes.select(
        "node", "size", "copies", F.explode("prefix").alias("shingle")
    )
    shingle_stats = prefixes.groupBy("shingle").agg(
        F.min("node").alias("leader"), F.count("*").alias("n")
    )
    leaders = materialize(shingle_stats.filter("n > 1").drop("n"), scratch)
    members = (
        join_dimension(prefixes, leaders, "shingle", "inner")
        .groupBy("node", "size", "copies")
        .agg(F.sort_array(F.collect_set("leader")).alias("leaders"))
        .select("*", F.posexplode("leaders").alias("place", "leader"))
        .withColumn("earlier", F.slice("leaders", 1, F.col("place")))
    )
    members = materialize(members.drop("leaders", "place"), scratch)
    num_blocks = join.blocks_for(F.count("*"), F.sum("size"))
    block_counts = members.groupBy("leader").agg(num_blocks.alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    return join_dimension(
        members, materialize(block_counts, scratch), "leader"
    ).withColumn("block", block)


def _components_with_link_counts(
    members: DataFrame, sets: DataFrame, join: JaccardJoin, scratch: Folder
) -> DataFrame:
    """Find connected components and link counts by evaluating every tile.

    Returns each linked ``twin`` with its ``links`` count and ``group``, the smallest node id in its
    component.
    """
    all_pairs = members.withColumns(
        {"lowest": F.lit(0), "highest": F.col("blocks") - 1}
    )
    links = materialize(_tile_links(all_pairs, sets, join), scratch)
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(_spanning_forest_edges(links), scratch).join(
        link_counts, "node"
    )
    return materialize(components.selectExpr("node AS twin", "links", "group"), scratch)


def _components_without_link_counts(
    members: DataFrame, sets: DataFrame, join: JaccardJoin, scratch: Folder
) -> DataFrame:
    """Find components from only the tiles that could add a connection, leaving ``links`` null."""
    # Links are not counted here, so pairs do not need to be deduplicated across groups.
    members = members.withColumn("earlier", F.array().cast("array<long>"))
    near_range = {
        "lowest": F.greatest(F.col("block") - join.near_blocks, F.lit(0)),
        "highest": F.least(F.col("block") + join.near_blocks, F.col("blocks") - 1),
    }
    links = _tile_links(members.withColumns(near_range), sets, join)
    components = connected_components(_spanning_forest_edges(links), scratch)
    large_groups = members.filter(F.col("blocks") > join.near_blocks + 1)
    if not large_groups.isEmpty():
        links = _tile_links(
            _reblock_unconnected_nodes(large_groups, components, join, scratch),
            sets,
            join,
        )
        forest, metrics = materialize_measured(
            _spanning_forest_edges(links), scratch, links=F.count("*")
        )
        if metrics["links"]:
            components = connected_components(
                forest.union(components.select("node", "group")), scratch
            )
    return components.selectExpr("node AS twin", "bigint(NULL) AS links", "group")


def _reblock_unconnected_nodes(
    members: DataFrame, components: DataFrame, join: JaccardJoin, scratch: Folder
) -> DataFrame:
    """Return the groups with nodes outside their largest component, reassigned to new blocks.

    Blocks of unconnected nodes are numbered first and paired with every block. Blocks of the
    largest component are paired only with blocks of unconnected nodes.
    """
    labelled = members.join(components.select("node", "group"), "node", "left")
    labelled = materialize(
        labelled.withColumn("group", F.coalesce("group", "node")), scratch
    )
    main_sets = F.col("main.sets")
    main_shingles = F.col("main.shingles")
    layouts = (
        labelled.groupBy("leader", "group")
        .agg(F.count("*").alias("sets"), F.sum("size").alias("shingles"))
        .groupBy("leader")
        .agg(
            F.max(F.struct("sets", "shingles", "group")).alias("main"),
            *[F.sum(name).alias(name) for name in ("sets", "shingles")],
        )
        .filter(F.col("sets") > main_sets)
        .select(
            "leader",
            F.col("main.group").alias("main_group"),
            join.blocks_for(main_sets, main_shingles).alias("inner"),
            join.blocks_for(
                F.col("sets") - main_sets, F.col("shingles") - main_shingles
            ).alias("outer"),
        )
    )
    is_unconnected = F.col("group") != F.col("main_group")
    inner = F.col("inner")
    outer = F.col("outer")
    node_hash = F.xxhash64("node")
    block_columns = {
        "block": F.when(is_unconnected, F.pmod(node_hash, outer)).otherwise(
            outer + F.pmod(node_hash, inner)
        ),
        "lowest": F.lit(0),
        "highest": F.when(is_unconnected, outer + inner).otherwise(outer) - 1,
    }
    with_layout = join_dimension(
        labelled, materialize(layouts, scratch), "leader", "inner"
    )
    return materialize(with_layout.withColumns(block_columns), scratch)


def _tile_links(members: DataFrame, sets: DataFrame, join: JaccardJoin) -> DataFrame:
    """Return the ``links`` count and component ``root`` of each linked ``node``, per tile."""
    segments = members.join(sets.select("node", "segments"), "node").select(
        *_BLOCK_KEYS, "node", F.posexplode("segments").alias("fragment", "segment")
    )
    fragment_overlaps = map_partitions(
        _build_tiles(segments, ["segment"], "fragment"),
        _count_fragment_overlaps,
        "leader LONG, row LONG, column LONG, overlaps ARRAY<INT>",
    )
    partial_overlaps = fragment_overlaps.groupBy(_TILE_KEYS).agg(
        F.collect_list("overlaps").alias("overlaps")
    )
    tiles = _build_tiles(members, ["size", "copies", "earlier"]).join(
        partial_overlaps, _TILE_KEYS
    )
    link_partition = partial(_link_tiles, percent=join.percent)
    return map_partitions(tiles, link_partition, "node LONG, root LONG, links LONG")


def _spanning_forest_edges(links: DataFrame) -> DataFrame:
    return (
        links.filter("node != root").selectExpr("node AS src", "root AS dst").distinct()
    )


def _build_tiles(members: DataFrame, values: list[str], *keys: str) -> DataFrame:
    """Collect each block pair's ``left`` and ``right`` members; ``right`` is null in self-pairs."""
    content = F.sort_array(F.collect_list(F.struct("node", *values))).alias("content")
    blocks = members.groupBy(*_BLOCK_KEYS, *keys).agg(content)
    block_pairs = blocks.withColumn("other", F.explode(F.sequence("lowest", "highest")))
    row = F.least("block", "other")
    column = F.greatest("block", "other")
    is_left = F.col("block") <= F.col("other")
    tiles = block_pairs.groupBy(
        "leader", row.alias("row"), column.alias("column"), *keys
    ).agg(
        F.first(F.when(is_left, F.col("content")), ignorenulls=True).alias("left"),
        F.first(F.when(~is_left, F.col("content")), ignorenulls=True).alias("right"),
    )
    return tiles.filter("left IS NOT NULL AND (row = column OR right IS NOT NULL)")


def _iter_tile_sides(
    tiles: pa.RecordBatch,
) -> Iterator[tuple[pa.StructArray, pa.StructArray]]:
    for left, right in zip(tiles["left"], tiles["right"], strict=True):
        left_members = left.values
        yield left_members, right.values if right.is_valid else left_members


def _count_fragment_overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for tiles in batches:
        overlaps = [
            _count_overlaps(*sides, "segment").ravel()
            for sides in _iter_tile_sides(tiles)
        ]
        yield {name: tiles[name] for name in _TILE_KEYS} | {"overlaps": overlaps}


def _count_overlaps(
    left: pa.StructArray, right: pa.StructArray, field: str
) -> np.ndarray:
    """Return the intersection size of the ``field`` lists for every left and right member pair."""
    lists = left.field(field)
    if right is not left:
        lists = pa.concat_arrays([lists, right.field(field)])
    encoded = lists.flatten().dictionary_encode()
    rows = pc.list_parent_indices(lists).to_numpy()
    columns = encoded.indices.to_numpy()
    overlaps = np.zeros((len(left), len(right)), np.int32)
    for start in range(0, len(encoded.dictionary), _MATRIX_COLUMNS):
        in_chunk = (start <= columns) & (columns < start + _MATRIX_COLUMNS)
        incidence = np.zeros(
            (len(lists), min(len(encoded.dictionary), _MATRIX_COLUMNS)), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (incidence[: len(left)] @ incidence[-len(right) :].T).astype(
            np.int32
        )
    return overlaps


def _link_tiles(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[dict]:
    for tiles in batches:
        results = [
            _link_tile(left, right, overlaps.values.flatten().to_numpy(), percent)
            for (left, right), overlaps in zip(
                _iter_tile_sides(tiles), tiles["overlaps"], strict=True
            )
        ]
        yield dict(
            zip(("node", "root", "links"), np.concatenate(results, axis=1), strict=True)
        )


def _link_tile(
    left: pa.StructArray,
    right: pa.StructArray,
    partial_overlaps: np.ndarray,
    percent: int,
) -> np.ndarray:
    nodes, sizes, copies = (
        [side.field(name).to_numpy() for side in (left, right)]
        for name in ("node", "size", "copies")
    )
    overlap = partial_overlaps.reshape(-1, len(left), len(right)).sum(axis=0)
    is_linked = 100 * overlap >= percent * (np.add.outer(*sizes) - overlap)
    is_linked &= _count_overlaps(left, right, "earlier") == 0
    rows, columns = np.nonzero(np.triu(is_linked, 1) if left is right else is_linked)
    endpoints = np.concatenate([nodes[0][rows], nodes[1][columns]])
    weights = np.concatenate([copies[1][columns], copies[0][rows]])
    node_ids, endpoints = np.unique(endpoints, return_inverse=True)
    roots = node_ids[_label_components(len(node_ids), endpoints.reshape(2, -1))]
    return np.array([node_ids, roots, np.bincount(endpoints, weights).astype(np.int64)])


def _label_components(count: int, edges: np.ndarray) -> np.ndarray:
    """Label nodes 0 to ``count - 1`` with the smallest node in their connected component."""
    roots = np.arange(count)
    while ((edge_roots := roots[edges])[0] != edge_roots[1]).any():
        np.minimum.at(roots, edge_roots.max(axis=0), edge_roots.min(axis=0))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots

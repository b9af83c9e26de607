"""Graph algorithms over edge lists with ``src``, ``dst`` and, where needed, ``weight`` columns.

Intermediate state is checkpointed to shared storage, so losing an executor only reruns its tasks.
The scratch directory is cleaned up once the result has been written.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silthouse.operators.merge import join_on_keys
from silthouse.operators.star import join_dimension
from silthouse.session import materialize, materialize_measured, shared_folder
from silthouse.sources.folders import Folder

ITERATIONS_PER_WRITE = 5
# Approximate number of outgoing edges per salt bucket when joining a hub to its score.
LINKS_PER_PIECE = 10_000
CONTRACTIONS_BY_NAME = 3


def page_rank(
    links: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute a weighted PageRank ``score`` per ``node``, spreading dangling scores uniformly."""
    with shared_folder(links.sparkSession).draft() as scratch:
        links = materialize(links, scratch)
        transitions = materialize(
            _transitions_with_dangling_pool(links, scratch), scratch
        )
        scores = transitions.filter("node IS NULL").selectExpr(
            "dst AS node", "pieces", "share AS score"
        )
        teleport = F.when(F.col("old.node").isNull(), 1 - damping).otherwise(0.0)
        new_score = F.sum(F.col("share") * (teleport + damping * F.col("score"))).alias(
            "score"
        )
        for iteration in range(1, iterations + 1):
            salted = scores.selectExpr(
                "node", "explode(sequence(1, pieces)) AS piece", "score"
            )
            contributions = join_on_keys(
                transitions, salted, ["node", "piece"], "inner"
            )
            scores = contributions.groupBy(F.col("dst").alias("node"), "pieces").agg(
                new_score
            )
            if iteration % ITERATIONS_PER_WRITE == 0 and iteration < iterations:
                scores = materialize(scores, scratch)
        return materialize(scores.filter("node IS NOT NULL").select("node", "score"))


def _transitions_with_dangling_pool(links: DataFrame, scratch: Folder) -> DataFrame:
    """Compute each edge's transition probability (``share``), pooling dangling nodes under null.

    The null node receives every contribution to a dangling node and redistributes it, along with
    the teleport probability, across all nodes. Each iteration then needs one join and one sum, with
    no global total to collect in between. Each edge also carries its salt bucket (``piece``) and
    the number of salt buckets of its ``dst`` (``pieces``).
    """
    endpoints = links.selectExpr("src AS node", "weight").union(
        links.selectExpr("dst", "NULL")
    )
    num_salts = F.floor(F.count("weight") / LINKS_PER_PIECE) + 1
    nodes, metrics = materialize_measured(
        endpoints.groupBy("node").agg(
            F.sum("weight").alias("out"), num_salts.alias("pieces")
        ),
        scratch,
        nodes=F.count("*"),
        dead_ends=F.count_if(F.isnull("out")),
    )
    num_nodes = max(metrics["nodes"], 1)
    pool = F.lit(None)
    pool_salts = F.lit(num_nodes // LINKS_PER_PIECE + 1)

    dst_nodes = nodes.selectExpr("node AS dst", "pieces", "out IS NULL AS dead_end")
    src_nodes = nodes.selectExpr("node AS src", "pieces AS own_pieces", "out")
    joined = join_dimension(links, dst_nodes, "dst")
    joined = join_dimension(
        joined, src_nodes, "src", unjoined=links.select("dst", "src")
    )
    target = F.struct("dst", "pieces")
    to_pool = F.struct(pool.alias("dst"), pool_salts.alias("pieces"))
    transitions = joined.select(
        F.col("src").alias("node"),
        (F.pmod(F.hash("dst"), F.col("own_pieces")) + 1).alias("piece"),
        (F.col("weight") / F.col("out")).alias("share"),
        F.inline(
            F.when(F.col("dead_end"), F.array(target, to_pool)).otherwise(
                F.array(target)
            )
        ),
    )
    from_pool = [
        pool,
        F.pmod(F.hash("node"), pool_salts) + 1,
        F.lit(1 / num_nodes),
        "node",
        "pieces",
    ]
    self_loop = [
        pool,
        F.lit(1),
        F.lit(metrics["dead_ends"] / num_nodes),
        pool,
        pool_salts,
    ]
    return transitions.union(nodes.select(*from_pool)).union(
        links.sparkSession.range(1).select(*self_loop)
    )


def connected_components(links: DataFrame, within: Folder | None = None) -> DataFrame:
    """Return each ``node`` with its component's minimum node ID (``group``) and ``size``.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020): every node merges into the
    neighbour with the lowest hash, so each round shrinks the graph by a constant factor regardless
    of its diameter. The first few rounds use the lowest node ID instead. Duplicates are usually
    linked as a star around their minimum node, which then collapses in one round, whereas hashing
    would only halve it. To include an isolated node, give it a self-loop.
    """
    with shared_folder(links.sparkSession).draft() as scratch:
        links, mappings = materialize(links.select("src", "dst"), scratch), []
        for step in count():
            src_is_lower = _merge_order("src", step) < _merge_order("dst", step)
            candidate = F.when(src_is_lower, F.col("src")).otherwise(F.col("dst"))
            mapping = (
                links.select(
                    F.explode(F.array("src", "dst")).alias("node"),
                    candidate.alias("choice"),
                )
                .groupBy("node")
                .agg(F.min_by("choice", _merge_order("choice", step)).alias("group"))
            )
            mappings.append(materialize(mapping, scratch))
            cross_edges = _contracted(links, mappings[-1]).filter("src != dst")
            undirected = cross_edges.selectExpr(
                "least(src, dst) AS src", "greatest(src, dst) AS dst"
            )
            links, metrics = materialize_measured(
                undirected.distinct(), scratch, links=F.count("*")
            )
            if not metrics["links"]:
                return materialize(_resolve_group_labels(mappings, scratch), within)


def _merge_order(node: str, step: int) -> Column:
    return F.col(node) if step < CONTRACTIONS_BY_NAME else F.xxhash64(node, F.lit(step))


def detect_communities(links: DataFrame) -> DataFrame:
    """Return each ``node`` with its community's minimum node ID (``group``) and ``size``.

    Uses a parallel Louvain method (Blondel et al., 2008), ignoring edge direction. Nodes move to
    the neighbouring community with the highest modularity gain until modularity stops improving.
    Communities are then contracted into nodes, and the process repeats until none merge. Modularity
    corrects for node degree, so hubs do not collapse all communities into one.
    """
    with shared_folder(links.sparkSession).draft() as scratch:
        symmetric_edges_sql = (
            "inline(array(struct(src, dst), struct(dst AS src, src AS dst)))"
        )
        links, mappings = links.selectExpr(symmetric_edges_sql, "weight"), []
        for level in count():
            aggregated = links.groupBy("src", "dst").agg(
                F.sum("weight").alias("weight")
            )
            links = materialize(aggregated, scratch)
            members, any_merged = _move_nodes(links, level, scratch)
            mappings.append(members.select("node", "group"))
            if not any_merged:
                return materialize(_resolve_group_labels(mappings, scratch))
            links = _contracted(links, mappings[-1])


def _move_nodes(
    links: DataFrame, level: int, scratch: Folder
) -> tuple[DataFrame, bool]:
    """Run Louvain's local moving phase; return the memberships and whether any nodes merged.

    Starts with one community per node and iterates while modularity improves. Moves that improve it
    individually can reduce it when applied together. If the first pass does not improve it, the
    number of moves is halved on each retry, down to the single best move, which always does.
    """
    degrees = links.groupBy(F.col("src").alias("node")).agg(
        F.sum("weight").alias("degree")
    )
    members, graph_metrics = materialize_measured(
        degrees.withColumn("group", F.col("node")), scratch, total=F.sum("degree")
    )
    seeds = count()
    has_move = F.col("best") != F.col("group")

    def evaluate_moves(members: DataFrame) -> tuple[DataFrame, dict]:
        best = _best_moves(
            candidate_communities(links, members),
            graph_metrics["total"] or 1,
            (level, next(seeds)),
        )
        # Sum as decimals so that floating-point error is not mistaken for an improvement.
        modularity = F.sum(F.col("held").cast("decimal(38, 9)"))
        return materialize_measured(
            best, scratch, modularity=modularity, moves=F.count_if(has_move)
        )

    (members, metrics), should_move, any_merged = (
        evaluate_moves(members),
        has_move,
        False,
    )
    while metrics["moves"]:
        group = F.when(should_move, F.col("best")).otherwise(F.col("group"))
        moved, new_metrics = evaluate_moves(
            members.select("node", "degree", group.alias("group"))
        )
        if new_metrics["modularity"] > metrics["modularity"]:
            members, metrics, should_move, any_merged = (
                moved,
                new_metrics,
                has_move,
                True,
            )
        elif any_merged:
            break
        else:
            metrics["moves"] //= 2
            should_move = has_move & _sample_moves(
                members.filter(has_move), metrics["moves"]
            )
    return members, any_merged


def _sample_moves(moves: DataFrame, sample_size: int) -> Column:
    """Return a predicate selecting about ``sample_size`` moves, always including the best one."""
    total, best_node = moves.agg(
        F.count("*"), F.max(F.struct("gain", "node"))["node"]
    ).first()
    return (F.col("node") == best_node) | (
        F.pmod(F.xxhash64("node"), F.lit(total)) < sample_size - 1
    )


def candidate_communities(links: DataFrame, members: DataFrame) -> DataFrame:
    """Return one row per node and candidate community (``offer``), including its current one.

    ``pull`` is the node's edge weight to the community; ``volume`` is the community's total degree.
    """
    dst_groups = members.selectExpr("node AS dst", "group AS offer")
    self_loops = members.selectExpr("node AS src", "node AS dst", "0 AS weight")
    neighbours = (
        links.filter("src != dst")
        .unionByName(self_loops)
        .withColumnRenamed("src", "node")
    )
    candidates = join_dimension(neighbours, dst_groups, "dst")
    weights = candidates.groupBy("node", "offer").agg(F.sum("weight").alias("pull"))
    volumes = members.groupBy(F.col("group").alias("offer")).agg(
        F.sum("degree").alias("volume")
    )
    # A hub skews both joins: its community is a candidate for all its neighbours, and vice versa.
    with_volumes = join_dimension(weights, volumes, "offer", unjoined=candidates)
    by_neighbour = neighbours.selectExpr("dst AS offer", "node")
    return join_dimension(with_volumes, members, "node", unjoined=by_neighbour)


def _best_moves(options: DataFrame, total: int, seed: tuple) -> DataFrame:
    """Return each node's ``best`` community, its ``gain`` and its current modularity (``held``).

    The seed defines a random ordering of communities. Nodes can only move down that ordering, which
    prevents two nodes from swapping communities. Modularity is scaled by the ``total`` weight.
    """
    is_current = F.col("offer") == F.col("group")
    seeds = [F.lit(value) for value in seed]
    other_volume = F.col("volume") - F.when(is_current, F.col("degree")).otherwise(0)
    score = F.col("pull") - F.col("degree") * (other_volume / total)
    current_score = F.max(F.when(is_current, score))
    return (
        options.filter(F.xxhash64("offer", *seeds) <= F.xxhash64("group", *seeds))
        .groupBy("node", "degree", "group")
        .agg(
            F.max(F.struct(score, is_current, "offer"))["offer"].alias("best"),
            (F.max(score) - current_score).alias("gain"),
            current_score.alias("held"),
        )
    )


def _contracted(links: DataFrame, groups: DataFrame) -> DataFrame:
    """Replace each edge's endpoints with their groups, salting hub edges by the other endpoint."""
    other_cols = links.drop("src", "dst").columns
    contracted = links
    for endpoint, opposite in (("src", "dst"), ("dst", "src")):
        lookup = groups.withColumnsRenamed(
            {"node": endpoint, "group": f"{endpoint}_group"}
        )
        contracted = join_dimension(
            contracted, lookup, endpoint, unjoined=links.select(opposite, endpoint)
        )
    return contracted.selectExpr("src_group AS src", "dst_group AS dst", *other_cols)


def _resolve_group_labels(mappings: list[DataFrame], scratch: Folder) -> DataFrame:
    """Compose the mappings, last (smallest) first, and label each group by its minimum node ID."""
    groups = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        final_groups = groups.selectExpr("node AS group", "group AS final")
        joined = join_dimension(mapping, final_groups, "group")
        groups = materialize(
            joined.selectExpr("node", "nvl(final, group) AS group"), scratch
        )
    labels = groups.groupBy("group").agg(
        F.min("node").alias("name"), F.count("*").alias("size")
    )
    labelled = join_dimension(groups, labels, "group")
    return labelled.selectExpr("node", "name AS group", "size")

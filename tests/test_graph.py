from collections import Counter
from itertools import combinations, pairwise
from random import Random
from unittest.mock import Mock

import numpy as np
import pytest

from silthouse.operators import graph
from silthouse.queries import networks, networks_sql
from tests.support import to_multiset, connect_duckdb, create_df, settings
from tests.test_physical_plans import LARGE_DATA_CONF, largest_task_share

EDGES_SCHEMA = "src BIGINT, dst BIGINT, weight BIGINT"


@pytest.mark.parametrize("piece_size", [1, 1000])
def test_page_rank_matches_power_iteration_with_dangling_nodes(
    spark, monkeypatch, piece_size
):
    monkeypatch.setattr(graph, "LINKS_PER_PIECE", piece_size)
    edges = [(0, 1, 3), (0, 2, 1), (1, 2, 2), (1, 3, 5), (2, 1, 1), (2, 4, 1)]
    weights = np.zeros((5, 5))
    for src, dst, weight in edges:
        weights[src, dst] = weight
    weights[weights.sum(axis=1) == 0] = 1
    scores = np.full(5, 1 / 5)
    for _ in range(7):
        scores = 0.15 / 5 + 0.85 * scores @ (
            weights / weights.sum(axis=1, keepdims=True)
        )
    actual_scores = dict(
        graph.page_rank(create_df(spark, EDGES_SCHEMA, *edges), iterations=7).collect()
    )
    assert actual_scores == pytest.approx(dict(enumerate(scores)), rel=1e-12)


def test_connected_components_handles_long_chain_star_and_isolated_node(spark):
    chain = Random(3).sample(range(-100, 100), 200)
    edges = [
        *pairwise(chain),
        *[(1000, leaf) for leaf in range(500, 520)],
        (7000, 7000),
    ]
    expected = [(node, -100, 200) for node in chain] + [(7000, 7000, 1)]
    expected += [(node, 500, 21) for node in (1000, *range(500, 520))]
    components_df = graph.connected_components(
        create_df(spark, "src BIGINT, dst BIGINT", *edges)
    )
    assert to_multiset(components_df) == to_multiset(expected)


@pytest.mark.parametrize(
    ("links", "most"),
    [([(leaf, 0) for leaf in range(1, 5000)], 1), ([*pairwise(range(64))], 14)],
    ids=["star", "sorted chain"],
)
def test_connected_components_converges_in_few_contractions(
    spark, monkeypatch, links, most
):
    contraction_spy = Mock(wraps=graph._contracted)
    monkeypatch.setattr(graph, "_contracted", contraction_spy)
    components_df = graph.connected_components(
        create_df(spark, "src BIGINT, dst BIGINT", *links)
    )
    num_nodes = len(links) + 1
    assert to_multiset(components_df) == to_multiset(
        (node, 0, num_nodes) for node in range(num_nodes)
    )
    assert contraction_spy.call_count <= most


def test_shared_hub_does_not_merge_communities(spark):
    cliques = [range(start, start + 6) for start in (10, 20, 30)]
    edges = [
        (src, dst, 5) for clique in cliques for src, dst in combinations(clique, 2)
    ]
    edges += [(node, 99, 6) for clique in cliques for node in clique]
    communities_df = graph.detect_communities(
        create_df(spark, EDGES_SCHEMA, *edges)
    ).filter("node != 99")
    assert to_multiset(communities_df.drop("size")) == to_multiset(
        (node, c[0]) for c in cliques for node in c
    )


def test_each_disjoint_pair_forms_one_community(spark):
    pairs_df = spark.range(1000).selectExpr(
        "2 * id AS src", "2 * id + 1 AS dst", "50L AS weight"
    )
    assert to_multiset(graph.detect_communities(pairs_df)) == to_multiset(
        (node, node // 2 * 2, 2) for node in range(2000)
    )


def test_star_hub_does_not_cause_task_skew(spark):
    spokes_df = spark.range(1, 20_000).selectExpr(
        "0L AS src", "id AS dst", "1L AS weight"
    )
    edges_df = spokes_df.union(spokes_df.select("dst", "src", "weight"))
    members_df = spark.range(20_000).selectExpr(
        "id AS node", "1L AS degree", "id AS group"
    )
    with settings(spark, LARGE_DATA_CONF):
        assert (
            largest_task_share(graph.candidate_communities(edges_df, members_df))
            < 2 / 32
        )


def test_empty_graph_has_no_communities(spark):
    assert graph.detect_communities(create_df(spark, EDGES_SCHEMA)).isEmpty()


def test_artist_communities_have_higher_modularity_than_genres(spark, large_data):
    connection = connect_duckdb(large_data)
    edges = connection.sql(networks_sql.ARTIST_TRANSITIONS).fetchall()
    genre_by_artist = dict(
        connection.sql("SELECT artist_id, genre FROM dim_artist").fetchall()
    )
    rows = networks.artist_communities(spark, large_data).collect()
    community_by_artist = {row.artist_id: row.community_id for row in rows}

    def modularity(labels):
        total_weight = sum(weight for _, _, weight in edges)
        volumes = Counter()
        for src, dst, weight in edges:
            volumes[labels.get(src)] += weight
            volumes[labels.get(dst)] += weight
        internal_weight = sum(
            weight for src, dst, weight in edges if labels.get(src) == labels.get(dst)
        )
        return internal_weight / total_weight - sum(
            (volume / total_weight / 2) ** 2 for volume in volumes.values()
        )

    sizes = Counter(community_by_artist.values())
    artist_ids = {node for edge in edges for node in edge[:2]}
    assert sorted(row.artist_id for row in rows) == sorted(artist_ids)
    assert all(row.community_size == sizes[row.community_id] for row in rows)
    assert modularity(community_by_artist) > 1.4 * modularity(genre_by_artist) > 0

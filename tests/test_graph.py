import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from reelmine.operators.graph import (
    betweenness,
    components,
    cuts,
    louvain,
    moves,
    partitions,
    paths,
)
from reelmine.operators.graph.components import Graph
from tests import brute_force
from tests.helpers import (
    EDGES_SCHEMA,
    EXTREME_IDS,
    RATINGS_SCHEMA,
    SAMPLE_RATINGS,
    assert_rows,
    make_df,
)

# Hand-computed edge betweenness for two small communities joined by a bridge.
SEVEN_VERTEX_BETWEENNESS = {
    (1, 2): 5.0,
    (1, 3): 1.0,
    (2, 3): 5.0,
    (2, 4): 12.0,
    (4, 5): 4.5,
    (4, 6): 4.0,
    (4, 7): 4.5,
    (5, 6): 1.5,
    (6, 7): 1.5,
}
PARTITION_SCHEMA = "vertex BIGINT, community BIGINT"
WEIGHTED_EDGES_SCHEMA = "a BIGINT, b BIGINT, weight BIGINT"


def make_planted_partition_edges(seed, n_groups, group_size, p_in, p_out, first=100):
    rng = random.Random(seed)
    return [
        (first + a, first + b)
        for a, b in combinations(range(n_groups * group_size), 2)
        if rng.random() < (p_in if a // group_size == b // group_size else p_out)
    ]


MIXED_EDGES = [
    *SEVEN_VERTEX_BETWEENNESS,
    *make_planted_partition_edges(1, 3, 5, 0.7, 0.08),
    (-(2**63), 2**63 - 1),
]
VERTICES = sorted(brute_force.build_adjacency(MIXED_EDGES))


@pytest.fixture(scope="module")
def mixed(spark):
    return Graph.of(make_df(spark, MIXED_EDGES, EDGES_SCHEMA))


def compute_edge_levels(graph):
    return cuts.with_levels(graph, betweenness.edge_betweenness(graph))


def test_seven_vertex_graph_matches_hand_computed_values(spark):
    graph = Graph.of(make_df(spark, SEVEN_VERTEX_BETWEENNESS, EDGES_SCHEMA))
    scores = [(*edge, score) for edge, score in SEVEN_VERTEX_BETWEENNESS.items()]
    assert_rows(betweenness.edge_betweenness(graph), scores)
    best_cut_df = cuts.best_cut(compute_edge_levels(graph))
    assert_rows(best_cut_df, [(1, 1), (2, 1), (3, 1), (4, 4), (5, 4), (6, 4), (7, 4)])
    assert partitions.modularity(
        graph.edges, best_cut_df
    ).first().modularity == pytest.approx(0.364198, 1e-5)


def test_components_of_chains_stars_and_isolated_vertices(spark, any_size):
    chain = [(n, n + 1) for n in range(1000, 1200)]
    star = [(5000, leaf) for leaf in range(4950, 5050)]
    edges = [*MIXED_EDGES, *chain, *star, *star, (9, 9), (31, 30)]
    components_df = components.connected_components(make_df(spark, edges, EDGES_SCHEMA))
    assert_rows(components_df, brute_force.components(edges).items())


def test_below_threshold_and_null_edges_yield_singleton_components(spark):
    rows = [
        (1, 2, 0.25),
        (2, 3, 0.2),
        (4, None, 1.0),
        (None, 5, 1.0),
        (6, 7, None),
        (None, None, 1.0),
    ]
    components_df = components.strong_link_components(
        make_df(spark, rows, f"{EDGES_SCHEMA}, weight DOUBLE"), 0.25
    )
    singletons = [(vertex, vertex, 1) for vertex in range(3, 8)]
    assert_rows(
        components.with_component_sizes(components_df),
        [(1, 1, 2), (2, 1, 2), *singletons],
    )


def test_threshold_sweep(spark, any_size):
    rng = random.Random(2)
    edges = [(a, b, rng.randint(1, 4)) for a, b in MIXED_EDGES]
    expected = []
    for threshold in (1, 3, 4, 9):
        filtered_edges = [edge for edge in edges if edge[2] >= threshold]
        sizes = Counter(brute_force.components(filtered_edges).values())
        expected.append(
            (
                threshold,
                sizes.total(),
                len(filtered_edges),
                len(sizes),
                max([0, *sizes.values()]),
            )
        )
    sweep_df = components.sweep_thresholds(
        make_df(spark, edges, WEIGHTED_EDGES_SCHEMA), "weight", (1, 3, 4, 9)
    )
    assert_rows(sweep_df, expected)


def test_shortest_paths(spark, mixed, any_size):
    roots = [1, 100, 107, 2**63 - 1]
    expected = [
        (
            root,
            vertex,
            len(vertex_paths[0]) - 1,
            len(vertex_paths),
            sorted({p[-2] for p in vertex_paths if p[1:]}),
        )
        for root in roots
        for vertex, vertex_paths in brute_force.shortest_paths(
            MIXED_EDGES, root
        ).items()
    ]
    roots_df = make_df(spark, [(root,) for root in [*roots, 999]], "root BIGINT")
    assert_rows(paths.shortest_paths(mixed, roots_df), expected)


def test_highest_degree_root_per_component(mixed):
    adjacency = brute_force.build_adjacency(MIXED_EDGES)
    labels = brute_force.components(MIXED_EDGES)
    roots = {
        labels[v]: v for v in sorted(VERTICES, key=lambda v: (len(adjacency[v]), -v))
    }
    assert_rows(
        paths.highest_degree_roots(mixed), [(vertex,) for vertex in roots.values()]
    )


def test_betweenness(mixed, any_size):
    expected = [
        (*edge, float(score))
        for edge, score in brute_force.betweenness(MIXED_EDGES).items()
    ]
    assert_rows(betweenness.edge_betweenness(mixed), expected)


def test_betweenness_from_sampled_roots(mixed, any_size):
    credits = brute_force.edge_credits(
        MIXED_EDGES, sorted(VERTICES, key=brute_force.priority)[:4]
    )
    expected = [
        (*edge, float(credit / 2 * len(VERTICES) / 4))
        for edge, credit in credits.items()
    ]
    assert_rows(betweenness.rooted_betweenness(mixed, 4), expected)


def test_betweenness_from_roots_sampled_per_component(mixed):
    labels = brute_force.components(MIXED_EDGES)
    expected = []
    for component in set(labels.values()):
        members = sorted(
            (v for v in VERTICES if labels[v] == component), key=brute_force.priority
        )
        component_edges = [edge for edge in MIXED_EDGES if labels[edge[0]] == component]
        for edge, credit in brute_force.edge_credits(
            component_edges, members[:7]
        ).items():
            expected.append(
                (*edge, float(credit / 2 * len(members) / len(members[:7])))
            )
    assert_rows(betweenness.sampled_betweenness(mixed, 7), expected)


@pytest.mark.parametrize(
    "edges",
    [
        MIXED_EDGES,
        list(combinations(range(6), 2)),
        [(1, 2), (2, 3), (3, 4), (1, 4), (1, 3), (4, 5)],
    ],
    ids=["mixed", "clique", "kite"],
)
def test_cut_profile_and_best_cut_match_brute_force(spark, any_size, edges):
    levels = {
        edge: math.floor(1000 * score)
        for edge, score in brute_force.betweenness(edges).items()
    }
    steps = [
        (brute_force.modularity(edges, labels), step, level, labels)
        for step, (level, labels) in enumerate(brute_force.cuts(levels))
    ]
    scores = [
        (*edge, float(score)) for edge, score in brute_force.betweenness(edges).items()
    ]
    scores_df = make_df(spark, scores, f"{EDGES_SCHEMA}, betweenness DOUBLE")
    graph = cuts.with_levels(Graph.of(scores_df.select("a", "b")), scores_df)
    assert_rows(
        cuts.cut_profile(graph),
        [
            (step, level, len(set(labels.values())), float(q))
            for q, step, level, labels in steps
        ],
    )
    assert_rows(cuts.best_cut(graph), max(steps)[3].items())


def test_weighted_modularity_and_contraction(spark, any_size):
    edges = [(a, b, 1 + (a + b) % 3) for a, b in MIXED_EDGES]
    labels = {vertex: vertex % 3 for vertex in VERTICES}
    pair_weights = Counter()
    for a, b, weight in edges:
        pair_weights[tuple(sorted((labels[a], labels[b])))] += weight
    internal_weight = sum(weight for (a, b), weight in pair_weights.items() if a == b)
    args = (
        make_df(spark, edges, WEIGHTED_EDGES_SCHEMA),
        make_df(spark, labels.items(), PARTITION_SCHEMA),
        "weight",
    )
    assert_rows(
        partitions.community_edges(*args),
        [(*pair, n) for pair, n in pair_weights.items()],
    )
    modularity = float(brute_force.modularity(edges, labels))
    assert_rows(
        partitions.modularity(*args),
        [(3, pair_weights.total(), internal_weight, modularity)],
    )


def test_top_tag_partition_matches_hand_computed_modularity(spark):
    """The top tag is "a" for users 1-3 (a tie for 3) and "b" for 4-5; users 6-7 have no tag."""
    tags_by_user = {
        1: "a",
        2: "aab",
        3: "ba",
        4: "abb",
        5: "b",
        6: ["", "", None],
        9: "a",
    }
    rows = [
        (user, tag) for user, user_tags in tags_by_user.items() for tag in user_tags
    ]
    edges_df = make_df(spark, SEVEN_VERTEX_BETWEENNESS, EDGES_SCHEMA)
    tags_df = make_df(spark, rows, "user_id BIGINT, tag STRING")
    communities_df = partitions.partition_by_top_tag(edges_df, tags_df)
    null_model_term = (7**2 + 6**2 + 3**2 + 2**2) / 18**2
    assert_rows(
        partitions.modularity(edges_df, communities_df),
        [(4, 9.0, 4.0, 4 / 9 - null_model_term)],
    )


def test_most_rated_movies_per_community(spark):
    """Users 1 and 2 both rated movies 100 to 300; users 3 and 4 only share movie 100."""
    communities_df = make_df(spark, [(1, 1), (2, 1), (3, 3), (4, 3)], PARTITION_SCHEMA)
    top_movies_df = partitions.most_rated_movies(
        communities_df, make_df(spark, SAMPLE_RATINGS, RATINGS_SCHEMA), k=2
    )
    first_community_rows = [(1, 1, 100, 2, 4.0), (1, 2, 200, 2, 3.0)]
    assert_rows(
        top_movies_df, [*first_community_rows, (3, 1, 100, 2, 3.5), (3, 2, 200, 1, 4.0)]
    )


def test_louvain_matches_sequential_modularity_regardless_of_size_limits(
    spark, request
):
    rng = random.Random(3)
    hub_edges = [(0, vertex) for vertex in range(100, 196, 2)]
    pairs = [
        *make_planted_partition_edges(3, 8, 12, 0.5, 0.02),
        *hub_edges,
        *SEVEN_VERTEX_BETWEENNESS,
    ]
    edges = [(a, b, rng.randint(1, 3)) for a, b in pairs]
    labels = dict(
        louvain.louvain(
            Graph.of(make_df(spark, edges, WEIGHTED_EDGES_SCHEMA)), "weight"
        ).collect()
    )

    modularity = brute_force.modularity(edges, labels)
    assert (
        modularity >= brute_force.modularity(edges, brute_force.louvain(edges)) - 0.01
    )
    component_ids = brute_force.components(edges)
    assert all(labels[v] <= v and labels[labels[v]] == labels[v] for v in component_ids)
    assert all(component_ids[v] == component_ids[labels[v]] for v in component_ids)
    for x, y in combinations(set(labels.values()), 2):
        merged = {
            vertex: x if community == y else community
            for vertex, community in labels.items()
        }
        assert brute_force.modularity(edges, merged) <= modularity

    request.getfixturevalue("beyond_limits")
    reordered = Graph.of(
        make_df(spark, edges[::-1], WEIGHTED_EDGES_SCHEMA).repartition(3)
    )
    assert_rows(louvain.louvain(reordered, "weight"), labels.items())


def test_local_moving_converges_despite_pruned_sweeps(monkeypatch):
    edges = make_planted_partition_edges(5, 20, 15, 0.5, 0.01, first=0)
    arc_counts = []
    original_sweep = moves._CommunityState._sweep

    def spy_sweep(state, sources, *args):
        arc_counts.append(len(sources))
        return original_sweep(state, sources, *args)

    monkeypatch.setattr(moves._CommunityState, "_sweep", spy_sweep)
    random_states = np.random.default_rng(0).integers(1, 2**31 - 1, 300)
    total_degree = 2 * len(edges)
    labels = moves.move_in_task(
        *np.array(edges).T, np.ones(len(edges)), random_states, total_degree
    )
    assert (
        sum(arc_counts) < 0.5 * len(arc_counts) * arc_counts[0]
        and arc_counts[-1] == arc_counts[0]
    )

    volume = Counter(labels[np.ravel(edges)])
    for vertex, neighbours in brute_force.build_adjacency(edges).items():
        weights, current, degree = (
            Counter(labels[list(neighbours)]),
            labels[vertex],
            len(neighbours),
        )
        current_gain = weights[current] * total_degree - degree * (
            volume[current] - degree
        )
        assert all(
            weight * total_degree - degree * volume[target] <= current_gain
            for target, weight in weights.items()
        )


@pytest.mark.parametrize(
    "task_arcs", [0, 1_000], ids=["by_joins_alone", "ended_in_tasks"]
)
def test_join_based_and_in_task_moves_create_same_communities(
    spark, monkeypatch, task_arcs
):
    # All leaves join the hub's community, whose volume then makes singletons better for some.
    edges = [*((0, n, 2) for n in range(1, 9)), *((n, n, 2) for n in range(1, 9))]
    random_states = (
        spark.range(9)
        .selectExpr(moves.initial_random_state_sql("id", 0))
        .toArrow()[0]
        .to_numpy()
    )
    expected = moves.move_in_task(*np.array(edges).T, random_states, 64).tolist()
    assert 2 < len(set(expected)) < 9
    monkeypatch.setattr(moves, "TASK_ARCS", task_arcs)
    edges_df = make_df(spark, edges, WEIGHTED_EDGES_SCHEMA).selectExpr(
        "0L AS component", "*"
    )
    assert_rows(moves.move_with_joins(edges_df, 64, 0), enumerate(expected))


def test_louvain_ignores_row_order(spark):
    edges = make_planted_partition_edges(4, 4, 7, 0.6, 0.1)
    expected = louvain.louvain(Graph.of(make_df(spark, edges, EDGES_SCHEMA))).collect()
    assert_rows(
        louvain.louvain(
            Graph.of(make_df(spark, edges[::-1], EDGES_SCHEMA).repartition(3))
        ),
        expected,
    )


def test_louvain_levels_are_nested_and_increase_modularity(spark):
    ring = [(n, n + 1) for n in range(10, 69)] + [
        (10, 69),
        tuple(sorted(EXTREME_IDS[:2])),
    ]
    rows = louvain.hierarchy(Graph.of(make_df(spark, ring, EDGES_SCHEMA))).collect()
    level_stats = sorted(
        {(row.level, row.n_communities, row.modularity) for row in rows}
    )
    labels_by_level = [
        {r.vertex: r.community for r in rows if r.level == level}
        for level, *_ in level_stats
    ]
    assert len(labels_by_level) > 1
    for (_, n_communities, modularity), labels in zip(level_stats, labels_by_level):
        assert (len(labels), len(set(labels.values()))) == (62, n_communities)
        assert modularity == pytest.approx(brute_force.modularity(ring, labels))
    for finer, coarser in zip(labels_by_level, labels_by_level[1:]):
        assert all(
            coarser[vertex] == coarser[community] for vertex, community in finer.items()
        )
        assert brute_force.modularity(ring, coarser) > brute_force.modularity(
            ring, finer
        )


def test_empty_graph(spark):
    graph = Graph.of(make_df(spark, [], EDGES_SCHEMA))
    assert (
        cuts.cut_profile(compute_edge_levels(graph)).count()
        == cuts.best_cut(compute_edge_levels(graph)).count()
        == 0
    )
    assert_rows(
        partitions.modularity(graph.edges, louvain.louvain(graph)), [(0, 0, 0, None)]
    )

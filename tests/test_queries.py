"""Check each named query on the sample tables against its reference SQL or its invariants."""

import functools
import inspect
import math
import statistics
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate

import duckdb
import numpy as np
import pytest

from reelmine.queries import (
    feeds,
    files,
    graphs,
    itemsets,
    posts,
    ratings,
    recommend,
    similarity,
    streams,
)
from reelmine.queries.common import TRAINING_CTE
from reelmine.sources.readers import table_path
from reelmine.sources.schemas import TABLES
from tests import brute_force
from tests.helpers import assert_rows

MODULES = (
    ratings,
    files,
    itemsets,
    similarity,
    recommend,
    graphs,
    feeds,
    posts,
    streams,
)
QUERIES = {
    name: function
    for module in MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
}
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


@pytest.fixture(scope="module")
def result(request, spark, data_dir):
    """Yield a cached lookup of query rows by name. Full-module runs submit all queries up front."""
    with ThreadPoolExecutor(4) as pool:
        submit_query = functools.cache(
            lambda name: pool.submit(lambda: QUERIES[name](spark, data_dir).collect())
        )
        selected_tests = [
            test for test in request.session.items if test.module is request.module
        ]
        for name in QUERIES if len(selected_tests) > len(SQL_STATEMENTS) else ():
            submit_query(name)
        yield lambda name: submit_query(name).result()
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def sql(data_dir):
    connection = duckdb.connect()
    for table in TABLES:
        connection.sql(f"CREATE VIEW {table} AS FROM '{table_path(data_dir, table)}'")
    return lambda statement: connection.sql(statement).fetchall()


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(result, sql, name):
    expected = sql(SQL_STATEMENTS[name])
    assert expected
    assert_rows(result(name), expected)


def index_by_pair(rows):
    return {(row[0], row[1]): row[-1] for row in rows}


def test_sampled_movie_sets(result):
    exact = {row.itemset: row.support for row in result("frequent_movie_sets")}
    assert {
        row.itemset: row.support_estimate for row in result("sampled_movie_sets")
    } == exact


def test_similar_movies(result):
    approx = index_by_pair(result("similar_movies"))
    exact = index_by_pair(result("exact_similar_movies"))
    assert approx.items() <= exact.items() and len(approx) >= 0.75 * len(exact)
    assert all(pair in approx for pair, score in exact.items() if score == 1)


def test_estimated_link_jaccard(result):
    exact = index_by_pair(
        row for row in result("linked_movie_jaccard") if row.n_a and row.n_b
    )
    estimates = index_by_pair(result("estimated_link_jaccard"))
    assert estimates.keys() == exact.keys()
    errors = [abs(estimates[pair] - exact[pair]) for pair in exact]
    assert max(errors) < 0.15 and statistics.fmean(errors) < 0.04


@pytest.fixture(scope="module")
def known(sql):
    """Map each held-out pair whose user and movie appear in training to its rating, or None."""
    return index_by_pair(sql(f"""WITH {TRAINING_CTE}
            SELECT user_id, movie_id, rating
            FROM requested LEFT JOIN rated USING (user_id, movie_id)
            WHERE user_id IN (SELECT user_id FROM training)
              AND movie_id IN (SELECT movie_id FROM training)"""))


def rmse(predictions, actual):
    errors = [
        rating - predictions[pair]
        for pair, rating in actual.items()
        if rating is not None
    ]
    return math.sqrt(statistics.fmean(error**2 for error in errors))


@pytest.fixture(scope="module")
def error_of_the_mean(result, known):
    mean = statistics.fmean(row.rating for row in result("training_set"))
    return rmse(dict.fromkeys(known, mean), known)


def test_als_predictions(result, known, error_of_the_mean):
    predictions = index_by_pair(result("als_predictions"))
    assert (
        predictions.keys() == known.keys()
        and rmse(predictions, known) < error_of_the_mean
    )


def test_als_error_report(result, known):
    metrics = {row.metric: row.value for row in result("als_error_report")}
    assert metrics.pop("rmse") == pytest.approx(
        rmse(index_by_pair(result("als_predictions")), known), 1e-4
    )
    assert sum(metrics.values()) == sum(rating is not None for rating in known.values())


def test_als_factors(result, known, error_of_the_mean):
    vectors = index_by_pair(result("als_factors"))
    training = index_by_pair(result("training_set"))
    scores = {
        (u, m): np.dot(vectors["user", u], vectors["movie", m])
        for u, m in training | known
    }
    assert {len(vector) for vector in vectors.values()} == {10}
    assert rmse(scores, training) <= 0.6 * statistics.pstdev(training.values())
    assert rmse(scores, known) < error_of_the_mean


def test_als_user_fold_in(result, sql):
    vectors = index_by_pair(result("als_factors"))
    training = index_by_pair(result("training_set"))
    heldout = set(sql("SELECT user_id, movie_id FROM heldout_pairs"))
    new_ratings = defaultdict(list)
    for *_, user, movie, rating, _ in result("ratings_csv_load"):
        is_valid = (
            user is not None
            and ("movie", movie) in vectors
            and 0.5 <= (rating or 0) <= 5
        )
        if is_valid and (user, movie) not in heldout:
            new_ratings[user, movie].append(rating)
    merged = training | {
        pair: statistics.fmean(values) for pair, values in new_ratings.items()
    }
    user_ratings = brute_force.group_by_user(
        (*pair, rating) for pair, rating in merged.items()
    )
    expected = {key: (False, factors) for key, factors in vectors.items()}
    for user, _ in new_ratings:
        movie_vectors = [vectors["movie", movie] for movie in user_ratings[user]]
        expected["user", user] = True, brute_force.fit_ridge(
            movie_vectors, user_ratings[user].values(), 0.1
        )
    assert new_ratings
    assert_rows(
        result("als_user_fold_in"), [(*key, *rest) for key, rest in expected.items()]
    )


def test_als_parameter_sweep(result, error_of_the_mean):
    best, *others = sorted(result("als_parameter_sweep"), key=lambda row: row.rmse)
    assert best.is_best and best.rmse < error_of_the_mean and len(others) == 5
    assert all(row.n_scored == best.n_scored and not row.is_best for row in others)


def test_als_top_movies(result):
    rated = index_by_pair(result("leave_one_out_means"))
    rating_counts = Counter(movie for _, movie in rated)
    recs_by_user = defaultdict(list)
    n_candidates = sum(n >= 20 for n in rating_counts.values())
    n_seen = Counter(user for user, movie in rated if rating_counts[movie] >= 20)
    for user, _, movie, score in sorted(result("als_top_movies")):
        assert rating_counts[movie] >= 20 and (user, movie) not in rated
        recs_by_user[user].append((-score, movie))
    for user in {user for user, _ in rated}:
        assert recs_by_user[user] == sorted(recs_by_user[user])
        assert len(recs_by_user[user]) == min(10, n_candidates - n_seen[user])


def test_stream_als_scoring(result, sql, known, error_of_the_mean):
    responses = result("stream_als_scoring")
    requests_sql = "SELECT *, count(*) FROM heldout_pairs WHERE columns(*) IS NOT NULL GROUP BY ALL"
    assert_rows([row[:3] for row in responses], sql(requests_sql))
    predictions = index_by_pair(row for row in responses if row.known)
    assert (
        predictions.keys() == known.keys()
        and rmse(predictions, known) < error_of_the_mean
    )
    assert all(0 <= prediction <= 5 for prediction in predictions.values())


def test_recommender_comparison(result, known, error_of_the_mean):
    (row,) = result("recommender_comparison")
    errors = [
        rmse(index_by_pair(result(f"{kind}_based_predictions")), known)
        for kind in ("user", "item")
    ]
    n_rated = sum(rating is not None for rating in known.values())
    assert_rows([row[:4]], [(n_rated, error_of_the_mean, *errors)])
    assert row.rmse_als < row.rmse_mean


def test_sampled_edge_betweenness(result):
    exact = index_by_pair(result("edge_betweenness"))
    estimates = index_by_pair(result("sampled_edge_betweenness"))
    assert estimates.keys() == exact.keys()
    component_by_user = {row.user_id: row[1:] for row in result("user_components")}
    edges_by_component = defaultdict(list)
    for edge in exact:
        edges_by_component[component_by_user[edge[0]]].append(edge)
    for (_, n), edges in edges_by_component.items():
        tolerance = 1e-6 if n <= 100 else 0.06 * n * (n - 1)
        assert all(abs(estimates[edge] - exact[edge]) <= tolerance for edge in edges)
        assert sum(map(estimates.get, edges)) == pytest.approx(
            sum(map(exact.get, edges)), rel=0.1
        )


def test_rooted_movie_betweenness(result):
    edges = list(index_by_pair(result("movie_cooccurrence_graph")))
    movies = sorted(brute_force.build_adjacency(edges), key=brute_force.priority)
    credits = brute_force.edge_credits(edges, movies[:32])
    expected = [
        (*edge, float(credit / 2 * len(movies) / 32))
        for edge, credit in credits.items()
    ]
    assert_rows(result("rooted_movie_betweenness"), expected)


def assert_close_to_sequential_louvain(edges, labels, tolerance):
    components = brute_force.components(edges)
    assert labels.keys() == components.keys()
    assert all(
        community <= v and labels[community] == community
        for v, community in labels.items()
    )
    assert all(
        components[community] == components[v] for v, community in labels.items()
    )
    reference_modularity = brute_force.modularity(edges, brute_force.louvain(edges))
    assert brute_force.modularity(edges, labels) >= reference_modularity - tolerance
    degree, pair_weights = Counter(), Counter()
    for a, b, weight in edges:
        degree[labels[a]] += weight
        degree[labels[b]] += weight
        pair_weights[min(labels[a], labels[b]), max(labels[a], labels[b])] += weight
    total = degree.total()
    assert all(
        w * total <= degree[x] * degree[y]
        for (x, y), w in pair_weights.items()
        if x != y
    )


@pytest.fixture(scope="module")
def user_edges(result):
    return [(a, b, 1) for a, b, _ in result("corating_graph")]


def test_louvain_communities(result, user_edges):
    assert_close_to_sequential_louvain(
        user_edges, dict(result("louvain_communities")), 0.01
    )


def test_louvain_movie_communities(result):
    labels = dict(result("louvain_movie_communities"))
    assert_close_to_sequential_louvain(result("movie_cooccurrence_graph"), labels, 0.03)


def test_louvain_hierarchy_final_level_matches_communities(result):
    final_labels = {
        row.user_id: row.community for row in sorted(result("louvain_hierarchy"))
    }
    assert final_labels == dict(result("louvain_communities"))


def test_community_method_comparison(result, user_edges):
    expected = []
    for name in ("user_components", "betweenness_communities", "louvain_communities"):
        labels = dict(row[:2] for row in result(name))
        expected += [
            len(set(labels.values())),
            float(brute_force.modularity(user_edges, labels)),
        ]
    assert_rows(result("community_method_comparison"), [expected])


@pytest.fixture(scope="module")
def bit_lines(sql):
    return sql("SELECT feed_id, line_no, raw_line FROM bit_lines")


@pytest.fixture(scope="module")
def traces(bit_lines):
    bits = brute_force.parse_feed_bits(bit_lines)
    return {feed: brute_force.dgim(values, 1000) for feed, values in bits.items()}


def test_dgim_position_estimates(result, traces):
    expected = [
        (feed, seq, *counts)
        for feed, trace in traces.items()
        for seq, (_, *counts) in enumerate(trace, start=1)
    ]
    assert_rows([row[:-1] for row in result("dgim_position_estimates")], expected)


def test_dgim_line_estimates(result, bit_lines, traces):
    expected = [
        (feed, line_no, seq, *traces[feed][seq - 1][1:])
        for feed, lines in brute_force.parse_feed_lines(bit_lines).items()
        for (line_no, _), seq in zip(lines, accumulate(len(bits) for _, bits in lines))
    ]
    assert_rows([row[:-1] for row in result("dgim_line_estimates")], expected)


def test_dgim_accuracy(result, traces):
    expected = []
    for feed, trace in traces.items():
        errors = [
            100 * abs(actual - estimate) / actual
            for _, estimate, actual in trace
            if actual
        ]
        summary = (statistics.fmean(errors), max(errors)) if errors else (None, None)
        expected.append((feed, len(trace), len(errors), *summary))
    assert_rows(result("dgim_accuracy"), expected)


def test_stream_window_ones(result, traces):
    expected = [(feed, len(trace), *trace[-1][1:]) for feed, trace in traces.items()]
    assert_rows(result("stream_window_ones"), expected)


def test_stream_dgim_buckets(result, traces):
    expected = [
        (feed, *bucket) for feed, trace in traces.items() for bucket in trace[-1][0]
    ]
    assert_rows(result("stream_dgim_buckets"), expected)


def test_long_window_ones(result, bit_lines):
    bits = brute_force.parse_feed_bits(bit_lines)
    assert len(result("long_window_ones")) == 3 * len(bits)
    for feed, window, n_bits, estimate in result("long_window_ones"):
        actual = sum(bits[feed][-window:])
        assert n_bits == len(bits[feed]) and abs(estimate - actual) <= actual / 2


def test_stream_report_history(result, traces):
    history = result("stream_report_history")
    assert len({row[:3] for row in history}) == len(history)
    for row in history:
        if row.stream == "bits":
            assert (row.estimate, row.actual) == traces[row.feed_id][row.n_seen - 1][1:]
    latest = {row.feed_id: row for row in sorted(history, key=lambda row: row.batch_id)}
    top_hashtags = sorted(result("stream_sample_report"))
    last_report = latest.pop(None)
    assert last_report.batch_id == streams.HISTORY_DELIVERIES - 1
    assert last_report.n_seen == top_hashtags[0].n_seen
    assert last_report.top_hashtags == [row.hashtag for row in top_hashtags]
    assert all(latest[feed].n_seen == len(trace) for feed, trace in traces.items())


def test_stream_delivery_windows(result, sql):
    batches = defaultdict(list)
    delivery_rows = sql(
        "SELECT delivery_no, feed_id, line_no, raw_line FROM bit_deliveries"
    )
    for delivery_no, *line in delivery_rows:
        batches[delivery_no, line[0]].append(tuple(line))
    bits = defaultdict(list)
    last_line = defaultdict(lambda: -math.inf)
    expected = []
    for (delivery_no, feed), lines in sorted(batches.items()):
        new_lines = [line for line in lines if line[1] > last_line[feed]]
        counts = (None, None, None)
        if parsed_lines := brute_force.parse_feed_lines(new_lines)[feed]:
            bits[feed] += [bit for _, line_bits in parsed_lines for bit in line_bits]
            last_line[feed] = parsed_lines[-1][0]
            counts = len(bits[feed]), *brute_force.dgim(bits[feed], 1000)[-1][1:]
        if parsed_lines or new_lines != lines:
            expected.append((delivery_no, feed, *counts, len(lines) - len(new_lines)))
    assert_rows(result("stream_delivery_windows"), expected)

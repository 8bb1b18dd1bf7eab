"""Brute-force reference implementations used to verify the operators."""

import hashlib
import statistics
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np

from reelmine.functions.hashing import MINHASH_COEFFICIENTS, MINHASH_MODULUS


def priority(key, seed=0):
    return hashlib.md5(f"{seed}:{key}".encode()).hexdigest()


def jaccard(x, y):
    return len(x & y) / len(x | y)


def overlaps(sets):
    return [
        (a, b, len(sets[a] & sets[b]), jaccard(sets[a], sets[b]))
        for a, b in combinations(sorted(sets), 2)
    ]


def minhash_signature(elements):
    return [
        min((a * x + b) % MINHASH_MODULUS for x in elements)
        for a, b in MINHASH_COEFFICIENTS
    ]


def count_matching_bands(x, y, n_bands):
    width = len(x) // n_bands
    return sum(
        x[start : start + width] == y[start : start + width]
        for start in range(0, len(x), width)
    )


def frequent_itemsets(baskets, min_support):
    counts = Counter(
        itemset
        for basket in baskets
        for size in range(1, len(basket) + 1)
        for itemset in combinations(sorted(basket), size)
    )
    return {
        itemset: support
        for itemset, support in counts.items()
        if support >= min_support
    }


def group_by_user(ratings):
    users = defaultdict(dict)
    for user, movie, rating in ratings:
        users[user][movie] = rating
    return dict(users)


def pearson(x, y):
    co_rated = sorted(x.keys() & y.keys())
    xs = [x[movie] for movie in co_rated]
    ys = [y[movie] for movie in co_rated]
    return (
        statistics.correlation(xs, ys) if len(set(xs)) > 1 and len(set(ys)) > 1 else 0.0
    )


def predict_user_based(training, user, movie):
    users = group_by_user(training)
    if user not in users:
        return statistics.fmean(rating for *_, rating in training)
    terms = [
        (
            weight,
            other[movie] - statistics.fmean(r for m, r in other.items() if m != movie),
        )
        for other in users.values()
        if movie in other
        and len(other) > 1
        and abs(weight := pearson(users[user], other)) >= 1e-9
    ]
    offset = (
        sum(w * d for w, d in terms) / sum(abs(w) for w, _ in terms) if terms else 0
    )
    return min(max(statistics.fmean(users[user].values()) + offset, 0.0), 5.0)


def weighted_mean(ratings, weights, movie):
    terms = [
        (weights.get(tuple(sorted((movie, other))), 0), r)
        for other, r in ratings.items()
    ]
    total_weight = sum(abs(weight) for weight, _ in terms)
    return (
        sum(weight * rating for weight, rating in terms) / total_weight
        if total_weight
        else None
    )


def fit_ridge(vectors, ratings, regularisation):
    vectors = np.array(vectors)
    penalty = np.sqrt(regularisation * len(vectors)) * np.eye(vectors.shape[1])
    targets = [*ratings, *[0] * len(penalty)]
    return np.linalg.lstsq(np.vstack([vectors, penalty]), targets)[0].tolist()


def build_adjacency(edges):
    adjacency = defaultdict(set)
    for a, b, *_ in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    return adjacency


def shortest_paths(edges, root):
    """Return all shortest paths from ``root``, grouped by destination vertex."""
    adjacency = build_adjacency(edges)
    paths = {root: [[root]]}
    frontier = [root]
    while frontier:
        new_paths = defaultdict(list)
        for vertex in frontier:
            for neighbour in adjacency[vertex] - paths.keys():
                new_paths[neighbour] += [[*path, neighbour] for path in paths[vertex]]
        paths.update(new_paths)
        frontier = list(new_paths)
    return paths


def edge_credits(edges, roots):
    credit = dict.fromkeys(edges, Fraction(0))
    for root in roots:
        for paths in shortest_paths(edges, root).values():
            for path in paths:
                for edge in zip(path, path[1:]):
                    credit[min(edge), max(edge)] += Fraction(1, len(paths))
    return credit


def betweenness(edges):
    return {
        edge: credit / 2
        for edge, credit in edge_credits(edges, build_adjacency(edges)).items()
    }


def components(edges, vertices=()):
    adjacency, labels = build_adjacency(edges), {}
    for root in sorted({*adjacency, *vertices}):
        stack = [root]
        while stack:
            if (vertex := stack.pop()) not in labels:
                labels[vertex] = root
                stack += adjacency[vertex]
    return labels


def modularity(edges, labels):
    weighted_edges = [(a, b, rest[0] if rest else 1) for a, b, *rest in edges]
    total = sum(weight for *_, weight in weighted_edges)
    degrees = Counter()
    for a, b, weight in weighted_edges:
        degrees[labels[a]] += weight
        degrees[labels[b]] += weight
    internal = sum(weight for a, b, weight in weighted_edges if labels[a] == labels[b])
    return Fraction(internal, total) - sum(
        Fraction(d, 2 * total) ** 2 for d in degrees.values()
    )


def cuts(levels):
    """Return ``level, partition`` for the uncut graph and each cut level that adds a component."""
    partitions = [(None, components(levels))]
    for level in sorted(set(levels.values()), reverse=True):
        labels = components(
            [edge for edge in levels if levels[edge] < level], build_adjacency(levels)
        )
        if labels != partitions[-1][1]:
            partitions.append((level, labels))
    return partitions


def louvain(edges):
    """Run sequential Louvain on ``a, b, weight`` edges, visiting nodes in ascending ID order."""
    total = 2 * sum(weight for *_, weight in edges)
    labels = {vertex: vertex for vertex in build_adjacency(edges)}
    while True:
        adjacency = defaultdict(Counter)
        for a, b, weight in edges:
            adjacency[labels[a]][labels[b]] += weight
            adjacency[labels[b]][labels[a]] += weight
        community = {node: node for node in adjacency}
        volume = {
            node: edge_weights.total() for node, edge_weights in adjacency.items()
        }
        previous = None
        while previous != community:
            previous = dict(community)
            for node, edge_weights in sorted(adjacency.items()):
                degree, weight_to = edge_weights.total(), Counter({community[node]: 0})
                volume[community[node]] -= degree
                for neighbour in edge_weights.keys() - {node}:
                    weight_to[community[neighbour]] += edge_weights[neighbour]
                community[node] = max(
                    weight_to, key=lambda c: weight_to[c] * total - degree * volume[c]
                )
                volume[community[node]] += degree
        if len(set(community.values())) == len(community):
            return labels
        labels = {vertex: community[node] for vertex, node in labels.items()}


def parse_feed_lines(lines):
    """Return sorted ``line_no, bits`` pairs per feed, dropping duplicate and null lines."""
    feeds = defaultdict(list)
    for feed, line_no, text in sorted({line for line in lines if line[2] is not None}):
        feeds[feed].append((line_no, [int(token == "1") for token in text.split(" ")]))
    return feeds


def parse_feed_bits(lines):
    return {
        feed: [bit for _, bits in feed_lines for bit in bits]
        for feed, feed_lines in parse_feed_lines(lines).items()
    }


def dgim(bits, window):
    """Return ``buckets, estimate, actual`` per bit. Buckets are ``end, size``, oldest first."""
    buckets, trace = [], []
    for position, bit in enumerate(bits, start=1):
        buckets = [(end, size) for end, size in buckets if end > position - window]
        buckets += [(position, 1)] * bit
        size = 1
        while (
            len(indices := [i for i, bucket in enumerate(buckets) if bucket[1] == size])
            == 3
        ):
            size *= 2
            buckets[indices[0] : indices[2]] = [(buckets[indices[1]][0], size)]
        sizes = [size for _, size in buckets]
        estimate = sum(sizes) - sizes[0] // 2 if sizes else 0
        trace.append(
            (buckets, estimate, sum(bits[max(position - window, 0) : position]))
        )
    return trace


def flatten_post(post):
    """Flatten a nested post into ``post_id, body, hashtags``."""
    post_id, text, extended, entities = post
    hashtags = (
        [tag["text"] for tag in entities["hashtags"] if tag["text"]] if entities else []
    )
    return post_id, extended["full_text"] if extended else text or "", tuple(hashtags)


def sample(flat_posts, k):
    return sorted(set(flat_posts), key=lambda post: priority(post[0]))[:k]


def top_hashtags(flat_posts, k=5):
    counts = Counter(tag for *_, hashtags in flat_posts for tag in hashtags)
    sorted_counts = sorted(counts.items(), key=lambda entry: (-entry[1], entry[0]))
    return [(rank, *entry) for rank, entry in enumerate(sorted_counts[:k], start=1)]


def mean_bytes(flat_posts):
    return statistics.fmean(len(body.encode()) for _, body, _ in flat_posts)

import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from reelmine.llm.count_trees import Forest
from reelmine.llm.divergence import SourceProfiles
from tests.helpers import assert_rows, make_df
from tests.llm.corpus import EDGE_CASE_TEXTS, make_text

DOCUMENTS_SCHEMA = "lang STRING, source STRING, text STRING"


def shares(counts, terms, smoothing=5):
    total = sum(counts[term] + smoothing for term in terms)
    return {term: 1 + 10**9 * (counts[term] + smoothing) // total for term in terms}


def rank_top_k(group_key, values, k=None):
    ordered = sorted(values.items(), key=lambda entry: (-entry[1], entry[0].encode()))
    return [(*group_key, *entry, rank) for rank, entry in enumerate(ordered[:k], 1)]


def reference_audit(rows, min_documents, k):
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for lang, source, text in ([value or "" for value in row] for row in rows):
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.encode().lower().decode()
        )
        term_counts[lang][source].update(terms)
        doc_freqs[lang].update(set(terms))
    distances, overused = [], []
    for lang, by_source in term_counts.items():
        vocabulary = [term for term, n in doc_freqs[lang].items() if n >= min_documents]
        baseline = shares(sum(by_source.values(), Counter()), vocabulary)
        profiles = {
            source: shares(counts, vocabulary) for source, counts in by_source.items()
        }
        for source, profile in profiles.items():
            l1_distances = {
                other_source: sum(
                    abs(profile[term] - other_profile[term]) for term in vocabulary
                )
                for other_source, other_profile in profiles.items()
                if other_source != source
            }
            excess = {
                term: profile[term] - baseline[term]
                for term in vocabulary
                if by_source[source][term]
            }
            distances += rank_top_k((lang, source), l1_distances)
            overused += rank_top_k((lang, source), +Counter(excess), k)
    return distances, overused


def make_alphabetic_text(seed, n_words):
    return make_text(seed, n_words, 90).translate(
        str.maketrans("0123456789", "abcdeÉGHIJ")
    )


def test_identical_subtrees_share_nodes_and_are_evaluated_once():
    counts = np.array([[1, 2] * 512, [3, 3, 0, 0] * 256, [1, 2] * 512])
    forest, evaluated_pairs = Forest(counts), []

    def compute_abs_difference(cost_ids, left, right):
        evaluated_pairs.extend(zip(left, right))
        return np.abs(left - right)

    assert forest.n_nodes == [4, 3, *[2] * 9] and forest.roots[0] == forest.roots[2]
    distances = forest.prices(
        np.array([0, 0]), np.array([0, 2]), np.array([1, 1]), compute_abs_difference
    )
    assert distances.tolist() == [np.abs(counts[0] - counts[1]).sum()] * 2
    assert sorted(evaluated_pairs) == [(1, 0), (1, 3), (2, 0), (2, 3)]


def test_audit_matches_reference_implementation(spark, any_corpus_size):
    sources = ["hot", "hot", "hot", "é", "Z", "🎮", "￮", None, ""]
    rows = [
        (["en", None][n % 2], sources[n % 9], make_alphabetic_text(n, 5 + n))
        for n in range(90)
    ]
    rows += [
        ("odd", source, text)
        for text in EDGE_CASE_TEXTS
        for source in ("a", "mirror", "b", "b")
    ]
    rows += [
        ("en", "long", make_alphabetic_text(0, 60_000)),
        ("en", "mute", None),
        ("en", "mute too", "1 2"),
    ]
    rows += [
        ("no terms", "a", "once"),
        ("no terms", "b", ""),
        *[("alone", "a", "x y")] * 3,
    ]
    conflicting_columns = (
        F.lit(1).alias(name) for name in ("term", "n", "rank", "segment", "a.b c")
    )
    profiles = SourceProfiles.of(
        make_df(spark, rows, DOCUMENTS_SCHEMA).select("*", *conflicting_columns), 3
    )
    distances, overused = reference_audit(rows, 3, 7)
    assert_rows(profiles.distances(), distances)
    assert_rows(profiles.overused_terms(7), overused)


def test_large_counts_do_not_lose_precision(spark):
    term_counts = {
        "a": {"x": 7 * 10**12 + 1, "y": 3},
        "b": {"x": 10**11, "y": 10**15 + 7},
    }
    denominators = {
        source: sum(counts.values()) + 10 for source, counts in term_counts.items()
    }
    group_rows = [
        ("en", source, 2, total, sum(denominators.values()) - 10)
        for source, total in denominators.items()
    ]
    count_rows = [
        ("en", s, t, "xy".index(t), n)
        for s, counts in term_counts.items()
        for t, n in counts.items()
    ]
    profiles = SourceProfiles(
        make_df(
            spark,
            group_rows,
            "lang STRING, source STRING, n_terms LONG, denominator LONG, lang_denominator LONG",
        ),
        make_df(
            spark,
            count_rows,
            "lang STRING, source STRING, term STRING, term_id LONG, n LONG",
        ),
        smoothing=5,
    )
    a, b = (shares(counts, "xy") for counts in term_counts.values())
    baseline = shares(Counter(term_counts["a"]) + Counter(term_counts["b"]), "xy")
    distance = sum(abs(a[term] - b[term]) for term in "xy")
    assert [row.distance for row in profiles.distances().collect()] == [distance] * 2
    excess = [("x", a["x"] - baseline["x"]), ("y", b["y"] - baseline["y"])]
    assert_rows(profiles.overused_terms().select("term", "excess"), excess)


def test_empty_input(spark):
    profiles = SourceProfiles.of(make_df(spark, [], DOCUMENTS_SCHEMA))
    assert_rows(profiles.distances(), [])
    assert_rows(profiles.overused_terms(), [])

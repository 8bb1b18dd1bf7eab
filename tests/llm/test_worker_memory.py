"""Tests for the Python worker count and per-worker memory usage of the corpus filters."""

import tracemalloc

import numpy as np

from reelmine.llm import decontamination, jaccard_join, toxicity
from reelmine.llm.terms import TermStatistics
from tests.helpers import make_df
from tests.litter import GARBAGE_MB, patch_with_memory_probe


def test_phrase_counting_input_plan_has_no_python_udf(spark, monkeypatch):
    original_phrases = TermStatistics.phrases
    plans = []

    def phrases_spy(statistics, df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_phrases(statistics, df)

    monkeypatch.setattr(TermStatistics, "phrases", phrases_spy)
    # These texts and labels are synthetic test data.
    rows = [
        (n, f"{'go away' if n % 2 else 'welcome'} {n}", n % 2, 1.0) for n in range(12)
    ]
    training_df = make_df(
        spark, rows, "doc_id BIGINT, text STRING, label DOUBLE, weight DOUBLE"
    )
    toxicity._learn_lexicon_voters(training_df, 100)
    assert len(plans) == 1 and "EvalPython" not in plans[0]


def test_unique_signature_owners_peak_memory_is_under_twice_input_size():
    rng = np.random.default_rng(0)
    signatures = rng.integers(-(2**63), 2**63, 400_000)
    owners = np.arange(400_000) // 100
    signatures[:2] = -(2**63), 2**63 - 1
    # The first owner shares half of its signatures with the last, and the second has one duplicate.
    signatures[-50:], signatures[101] = signatures[:50], signatures[100]
    tracemalloc.start()
    try:
        actual = jaccard_join._unique_signature_owners(
            zip(np.split(signatures, 4), np.split(owners, 4))
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert np.bincount(actual).tolist() == [50, 99, *[100] * 3_997, 50]
    assert peak_bytes < 2 * (signatures.nbytes + owners.nbytes)


def test_worker_releases_memory_after_decontamination(spark, monkeypatch):
    get_retained_mb = patch_with_memory_probe(
        spark, monkeypatch, decontamination, "_cut_passages"
    )
    # These texts are synthetic test data.
    docs_df = make_df(
        spark, [(1, "so a b c d e f"), (2, "g h")], "doc_id BIGINT, text STRING"
    )
    benchmark_df = make_df(spark, [(1, "a b c d e f")], "item_id BIGINT, text STRING")
    assert [
        row.doc_id
        for row in decontamination.drop_contaminated(docs_df, benchmark_df).collect()
    ] == [2]
    assert get_retained_mb() < GARBAGE_MB / 2

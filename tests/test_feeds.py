import random
import statistics
from itertools import accumulate

import pytest

from reelmine.operators.feeds import bits, dgim, histogram
from reelmine.sources import schemas
from tests import brute_force
from tests.helpers import assert_rows, make_df, make_edge_case_bit_lines

LINES = make_edge_case_bit_lines(1)
BITS = brute_force.parse_feed_bits(LINES)


@pytest.fixture
def lines(spark):
    return make_df(spark, random.Random(2).sample(LINES, len(LINES)), schemas.BIT_LINES)


def positions(feeds, window):
    return [
        (
            feed,
            seq,
            estimate,
            actual,
            100 * abs(actual - estimate) / actual if actual else None,
        )
        for feed, values in feeds.items()
        for seq, (_, estimate, actual) in enumerate(
            brute_force.dgim(values, window), start=1
        )
    ]


def test_position_estimates_match_hand_computed_trace(spark):
    lines = make_df(spark, [(1, 1, " ".join("1" * 7 + "0" * 8))], schemas.BIT_LINES)
    trace = {
        row.seq: (row.estimate, row.actual)
        for row in dgim.position_estimates(lines, 8).collect()
    }
    expected = {
        1: (1, 1),
        3: (2, 3),
        6: (5, 6),
        7: (5, 7),
        11: (5, 4),
        12: (2, 3),
        15: (0, 0),
    }
    assert expected.items() <= trace.items()


def test_sliding_counts_span_lines_but_not_feeds(lines, any_size):
    expected = [(feed, seq, actual) for feed, seq, _, actual, _ in positions(BITS, 20)]
    assert_rows(bits.sliding_counts(lines, 20), expected)


@pytest.mark.parametrize("window", [1, 2, 7, 20, 32, 75])
def test_position_estimates_match_sequential_dgim(lines, any_size, window):
    expected = positions(BITS, window)
    assert all(error is None or error <= 50 for *_, error in expected)
    assert_rows(dgim.position_estimates(lines, window), expected)


def test_line_estimates_across_multiple_full_segments(spark):
    rng = random.Random(3)
    rows = [
        (1, line_no, " ".join(rng.choices("01", [1, rng.choice([0.02, 1, 9])], k=700)))
        for line_no in range(200)
    ]
    expected = positions(brute_force.parse_feed_bits(rows), 1000)[699::700]
    estimates_df = dgim.line_estimates(make_df(spark, rows, schemas.BIT_LINES))
    assert_rows(estimates_df.drop("line_no"), expected)


def test_estimates_after_every_line(lines, any_size):
    metrics_by_position = {
        (feed, seq): metrics for feed, seq, *metrics in positions(BITS, 20)
    }
    expected = [
        (feed, line_no, seq, *metrics_by_position[feed, seq])
        for feed, feed_lines in brute_force.parse_feed_lines(LINES).items()
        for (line_no, _), seq in zip(
            feed_lines, accumulate(len(run) for _, run in feed_lines)
        )
    ]
    assert_rows(dgim.line_estimates(lines, 20), expected)


def test_accuracy_per_feed(lines):
    expected = []
    for feed, values in BITS.items():
        errors = [
            error for *_, error in positions({feed: values}, 20) if error is not None
        ]
        summary = (statistics.fmean(errors), max(errors)) if errors else (None, None)
        expected.append((feed, len(values), len(errors), *summary))
    assert_rows(dgim.evaluate_accuracy(lines, 20), expected)


def test_sliding_counts_rejects_zero_window_size(lines):
    with pytest.raises(ValueError):
        bits.sliding_counts(lines, 0)


def test_long_window_summaries_match_dgim_buckets(lines):
    expected = []
    for feed, values in BITS.items():
        buckets, *_ = brute_force.dgim(values, len(values))[-1]
        expected.append(
            (feed, len(values), [b for b in buckets if b[0] > len(values) - 100])
        )
    assert_rows(histogram.summarise_feeds(lines, 100), expected)


def test_long_window_estimate_error_is_at_most_50_percent(lines):
    windows = [1, 2, 3, 10, 50, 10**9]
    rows = histogram.window_estimates(lines, windows).collect()
    assert len(rows) == len(windows) * len(BITS)
    for feed, window, n_bits, estimate in rows:
        actual = sum(BITS[feed][-window:])
        assert n_bits == len(BITS[feed]) and abs(estimate - actual) <= actual / 2


def test_window_larger_than_segment(spark):
    rng = random.Random(3)
    window = bits.SEGMENT_BITS + 4_000
    input_rows = [
        (1, line_no, " ".join(rng.choices("01", k=1_000))) for line_no in range(150)
    ]
    prefix_sums = [0, *accumulate(brute_force.parse_feed_bits(input_rows)[1])]
    lines = make_df(spark, input_rows, schemas.BIT_LINES)
    rows = dgim.line_estimates(lines, window).collect()
    assert len(rows) == len(input_rows) and all(row.error_pct <= 50 for row in rows)
    assert all(
        row.actual == prefix_sums[row.seq] - prefix_sums[max(row.seq - window, 0)]
        for row in rows
    )
    last_window_df = bits.count_window_bits(
        bits.get_last_window_runs(bits.parse_bit_runs(lines), window)
    )
    assert_rows(
        last_window_df, [(1, 149, window, prefix_sums[-1] - prefix_sums[-1 - window])]
    )


def test_sliding_counts_avoids_sorting_positions_of_long_line(spark):
    schema = "feed_id BIGINT, line_no BIGINT, raw_line STRING"
    counts_df = bits.sliding_counts(
        make_df(spark, [(1, 1, " ".join("10" * 40_000))], schema), 6
    )
    assert_rows(
        counts_df, [(1, seq, min(3, (seq + 1) // 2)) for seq in range(1, 80_001)]
    )
    plan = counts_df._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan.split("Aggregate")[0]

"""Each job gets its input in three batches, restarts after each, and replays one batch."""

import json
import os
import random
import statistics
from collections import Counter
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest
from reelmine.sources import schemas, streams
from reelmine.sources.replay import recorded_deliveries, split_into_deliveries
from reelmine.streaming import feeds, posts, trends
from tests import brute_force
from tests.helpers import (
    make_arrow_table,
    assert_rows,
    make_nested_post,
    make_edge_case_bit_lines,
    make_edge_case_posts,
)

WINDOW = 20
LINES = make_edge_case_bit_lines(4)
BITS = brute_force.parse_feed_bits(LINES)
POSTS = make_edge_case_posts(5)
FLAT_POSTS = [brute_force.flatten_post(post) for post in POSTS]
RNG = random.Random(6)
RATINGS = [
    (
        RNG.choice([None, -3, 2**62, n]),
        RNG.choice([None, 1, 1, n % 9]),
        RNG.choice([None, 0.5, 4.0]),
        n,
    )
    for n in range(60)
] + [(1, 99, None, None)]


def split_into_thirds(rows):
    size = len(rows) // 3 + 1
    return [rows[start : start + size] for start in range(0, len(rows), size)]


def make_ordered_batches():
    """Return batches that preserve each feed's order; the last duplicates some earlier lines."""
    first, second, third = split_into_thirds(sorted(LINES, key=lambda line: line[1]))
    return [first, second, third + first[:9]]


@pytest.fixture
def deliver(spark, tmp_path):
    def run(job_class, schema, batches, **job_options):
        input_dir = tmp_path / "inbox"
        checkpoint_dir = tmp_path / "restart"
        input_dir.mkdir()
        for batch_id, rows in enumerate(batches):
            pq.write_table(
                make_arrow_table(rows, schema), input_dir / f"{batch_id}.parquet"
            )
            job = job_class(spark, f"{tmp_path}/output", **job_options)
            job.catch_up(
                streams.read_stream(spark, str(input_dir), schema), str(checkpoint_dir)
            )
            if batch_id == 1:
                # Simulate a crash after the batch is written but before the checkpoint commit.
                (checkpoint_dir / "commits" / "1").unlink()
                (checkpoint_dir / "commits" / ".1.crc").unlink()
        return job

    return run


def test_bits_are_numbered_across_batches(deliver):
    job = deliver(feeds.BitTokenJob, schemas.BIT_LINES, make_ordered_batches())
    expected = [
        (feed, seq, bit)
        for feed, bits in BITS.items()
        for seq, bit in enumerate(bits, 1)
    ]
    assert_rows(job.result(), expected)


def test_late_and_duplicate_lines_are_recorded_as_skipped(deliver):
    batches = [
        [(1, 1, "1 1"), (1, 3, "0 1")],
        [(1, 2, "1 0"), (2, 2, "1")],
        [(1, 3, "0 1")] * 2,
    ]
    job = deliver(feeds.BitTokenJob, schemas.BIT_LINES, batches)
    assert job.result().count() == 5
    assert_rows(job.skipped.history().filter("line_no = 2"), [(1, 1, 2, "1 0")])
    assert_rows(job.skipped_counts(), [(1, 1, 1), (2, 1, 2)])


def test_feed_resumes_from_bucket_state_alone(deliver, any_size):
    job = deliver(
        feeds.WindowBucketJob, schemas.BIT_LINES, make_ordered_batches(), window=WINDOW
    )
    buckets = {
        feed: brute_force.dgim(bits, WINDOW)[-1][0] for feed, bits in BITS.items()
    }
    assert_rows(
        job.result(), [(feed, *bucket) for feed in buckets for bucket in buckets[feed]]
    )


def test_window_counts_are_reported_for_feeds_with_new_lines(deliver, any_size):
    batches = make_ordered_batches()
    reports = []
    latest = {}
    for batch_id in range(3):
        for feed, bits in brute_force.parse_feed_bits(
            sum(batches[: batch_id + 1], [])
        ).items():
            report = (feed, len(bits), *brute_force.dgim(bits, WINDOW)[-1][1:])
            reports += [(batch_id, *report)] * (latest.get(feed) != report)
            latest[feed] = report
    job = deliver(feeds.WindowCountJob, schemas.BIT_LINES, batches, window=WINDOW)
    assert_rows(job.result(), latest.values())
    assert_rows(job.reports.history(), reports)


def test_plain_text_lines_are_processed_in_arrival_order(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    bits = BITS[7][:105]
    input_dir.mkdir()
    for file_index, start in enumerate(range(0, len(bits), 15)):
        file = input_dir / f"{9 - file_index}.txt"
        chunks = [bits[start : start + 4], bits[start + 4 : start + 15]]
        file.write_text("".join(" ".join(map(str, chunk)) + "\n" for chunk in chunks))
        os.utime(file, (1_700_000_000 + file_index,) * 2)
    job = feeds.WindowCountJob(spark, f"{tmp_path}/output", window=50, warm_up=True)
    stream = streams.read_bit_stream(
        spark, str(input_dir), "text", maxFilesPerTrigger="3"
    )
    query = job.start(stream, f"{tmp_path}/restart", "100 milliseconds")
    query.processAllAvailable()
    query.stop()
    trace = brute_force.dgim(bits, 50)
    assert_rows(
        job.reports.history(),
        [(1, 0, 90, *trace[89][1:]), (2, 0, 105, *trace[104][1:])],
    )


def test_out_of_order_lines_are_reordered_and_deduplicated(deliver):
    shuffled = random.Random(7).sample(LINES * 2, 2 * len(LINES))
    job = deliver(
        feeds.OutOfOrderWindowJob,
        schemas.BIT_LINES,
        split_into_thirds(shuffled),
        window=WINDOW,
    )
    expected = [
        (feed, lines[-1][0], len(BITS[feed][-WINDOW:]), sum(BITS[feed][-WINDOW:]))
        for feed, lines in brute_force.parse_feed_lines(LINES).items()
    ]
    assert_rows(job.result(), expected)


def as_json(post):
    return json.dumps(
        dict(zip(("post_id", "text", "extended_tweet", "entities"), post))
    )


def test_json_lines_are_stored_or_quarantined(deliver):
    # A synthetic limit notice and a truncated line, as would appear in a live feed.
    invalid_lines = [(-1, '{"limit":{"track":1}}'), (-2, as_json(POSTS[0])[:-1])]
    lines = [*invalid_lines, (-3, ""), (-4, "  "), *enumerate(map(as_json, POSTS))]
    job = deliver(posts.PostIngestJob, schemas.POST_LINES, split_into_thirds(lines))
    expected = [
        (n, post_id, body, len(body.encode()), tags)
        for n, (post_id, body, tags) in enumerate(FLAT_POSTS)
    ]
    assert_rows(job.result(), expected)
    assert_rows(job.quarantine.history().drop("batch_id"), invalid_lines)


def test_running_stats_accumulate_across_batches(deliver):
    matching_posts = [
        post for post in FLAT_POSTS if "#" in post[1] or "california" in post[1].lower()
    ]
    job = deliver(posts.RunningStatsJob, schemas.POSTS, split_into_thirds(POSTS))
    mean_chars = statistics.fmean(len(body) for _, body, _ in matching_posts)
    assert_rows(
        job.result(),
        [(len(matching_posts), brute_force.mean_bytes(matching_posts), mean_chars)],
    )
    assert job.reports.history().count() == 3


def test_running_stats_handle_empty_input_directory(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    stream = streams.read_post_stream(spark, f"{tmp_path}/inbox")
    job = posts.RunningStatsJob(spark, f"{tmp_path}/output")
    assert_rows(job.catch_up(stream, f"{tmp_path}/restart"), [(0, None, None)])


def test_hashtag_counts_and_top_hashtags_update_each_batch(deliver, any_size):
    job = deliver(
        posts.HashtagCountJob, schemas.POSTS, [POSTS[:70], POSTS[70:71], POSTS[71:]]
    )
    assert_rows(
        job.result(), Counter(tag for *_, tags in FLAT_POSTS for tag in tags).items()
    )
    expected_reports = [
        (batch_id, *top_hashtag)
        for batch_id, end in enumerate((70, 71, len(FLAT_POSTS)))
        for top_hashtag in brute_force.top_hashtags(FLAT_POSTS[:end])
    ]
    assert_rows(job.reports.history(), expected_reports)


def test_late_posts_update_trends_for_subsequent_hours(deliver, any_size):
    rng = random.Random(8)
    events = [
        (rng.uniform(-3, 30), rng.choices(["a", "A", "é", "z", None], k=3))
        for _ in range(60)
    ]
    first, second, third = split_into_thirds(events)
    # The late post cancels hour 124's increase but falls outside hour 125's 24-hour baseline.
    batches = [[*first, (124, "b"), (125, "c")], [*second, (None, "a")], third]
    batches[2].append((100.99, "bc" * 24))

    hourly_events = [
        (hour // 1, tags) for hour, tags in sum(batches, []) if hour is not None
    ]
    counts = Counter((hour, tag) for hour, tags in hourly_events for tag in tags if tag)
    expected = []
    for hour in {hour for hour, _ in counts}:
        current = {
            tag: n for (event_hour, tag), n in counts.items() if event_hour == hour
        }
        baseline = {
            tag: sum(counts[hour - lag, tag] for lag in range(1, 25)) for tag in current
        }
        negated_scores = sorted(
            (baseline[tag] - 24 * n, tag)
            for tag, n in current.items()
            if 24 * n > baseline[tag]
        )
        ranked = enumerate((tag for _, tag in negated_scores[:2]), 1)
        expected += [
            (3600 * hour, rank, tag, current[tag], baseline[tag])
            for rank, tag in ranked
        ]

    def make_timed_post(hour, tags):
        return *make_nested_post(1, None, tags), hour and datetime.fromtimestamp(
            3600 * hour, UTC
        )

    post_batches = [[make_timed_post(*event) for event in batch] for batch in batches]
    job = deliver(trends.TrendingHashtagJob, schemas.TIMED_POSTS, post_batches, top=2)
    assert_rows(job.result(), expected)


def test_streaming_sample_matches_batch_sample(deliver):
    job = deliver(posts.PostSampleJob, schemas.POSTS, split_into_thirds(POSTS), size=10)
    expected = [
        (slot, *post[:2])
        for slot, post in enumerate(brute_force.sample(FLAT_POSTS, 10), 1)
    ]
    assert_rows(job.result(), expected)
    assert job.samples.history().count() == 30


def test_sample_reports(deliver):
    matching_posts = [post for post in FLAT_POSTS if "games" in post[1].lower()]
    sampled_posts = brute_force.sample(matching_posts, 10)
    job = deliver(
        posts.SampleReportJob, schemas.POSTS, [[], *split_into_thirds(POSTS)], size=10
    )
    stats = len(matching_posts), brute_force.mean_bytes(sampled_posts)
    assert_rows(
        job.result(),
        [
            (*top_hashtag, *stats)
            for top_hashtag in brute_force.top_hashtags(sampled_posts)
        ],
    )
    assert job.reports.history().count() == 4


def test_deliveries_are_ordered_and_complete(spark):
    batches = split_into_deliveries(spark.range(2**60, 2**60 + 90_000, 1000), "id", 3)
    ids = [sorted(row.id for row in batch_df.collect()) for batch_df in batches]
    assert all(ids) and sum(ids, []) == list(range(2**60, 2**60 + 90_000, 1000))


def test_recorded_deliveries_scan_source_table_once(spark):
    n_scanned = spark.sparkContext.accumulator(0)

    def count_scanned_rows(batches):
        for batch in batches:
            n_scanned.add(len(batch))
            yield batch

    source_df = spark.range(9).selectExpr("id % 3 * -5 AS delivery_no", "id")
    deliveries = recorded_deliveries(
        source_df.mapInArrow(count_scanned_rows, source_df.schema)
    )
    actual = [
        (delivery_no, sorted(row.id for row in df.collect()))
        for delivery_no, df in deliveries
    ]
    assert (
        actual == [(-10, [2, 5, 8]), (-5, [1, 4, 7]), (0, [0, 3, 6])]
        and n_scanned.value == 9
    )

"""End-to-end tests of CLI jobs on CSV input files."""

import csv
import json

import pytest

from reelmine import cli
from reelmine.jobs.ingest import AverageStore, ingest_folder
from tests.brute_force import minhash_signature
from tests.helpers import (
    RATINGS_SCHEMA,
    SAMPLE_RATINGS,
    assert_rows,
    make_df,
    read_output_text,
)

LINES_SCHEMA = "file_id BIGINT, line_no BIGINT, raw_line STRING"
HEADER = "userId,movieId,rating,timestamp"


@pytest.fixture
def run(spark, tmp_path):
    """Provide a CLI runner that expands ``{name}`` to an input path and returns the output path."""
    files = {
        "ratings": [
            HEADER,
            *(f"{u},{m},{r},0" for u, m, r in SAMPLE_RATINGS),
            "made-up damage",
        ],
        "tags": ["userId,movieId,tag,timestamp", '1,100,"a, b",0', "1,200,z,0"],
        "heldout": ["userId,movieId", "1,200", "9,100"],
    }
    for name, lines in files.items():
        (tmp_path / f"{name}.csv").write_text("\n".join(lines))

    def run_command(command):
        paths = {name: tmp_path / f"{name}.csv" for name in files}
        cli.main(command.format(**paths, tmp=tmp_path, out=tmp_path / "out").split())
        return tmp_path / "out"

    return run_command


def read_table(spark, path):
    return spark.read.parquet(str(path), recursiveFileLookup=True)


def report(output):
    return list(csv.DictReader(read_output_text(output / "report").splitlines()))


def test_movie_averages(run):
    lines = read_output_text(run("movie-averages {ratings} {out}") / "csv").splitlines()
    assert lines == [
        "movieId,rating_avg",
        "100,3.4",
        "200,2.75",
        "300,2.75",
        f"400,{14 / 3}",
    ]


def test_tag_averages(run):
    lines = read_output_text(
        run("tag-averages {ratings} {tags} {out}") / "csv"
    ).splitlines()
    assert lines == ["tag,rating_avg", "z,2.75", '"a, b",3.4']


def test_frequent_itemsets(run):
    text = read_output_text(run("frequent-sets 1 {ratings} 4 {out}") / "text")
    assert text == "(100), (200), (300)\n\n(100, 200), (100, 300)\n\n"


def test_rule_recommendations(spark, run):
    output = run(
        "rule-recommendations {ratings} {out} --support 3 --min-confidence 0.8"
    )
    assert_rows(
        read_table(spark, output / "table"),
        [(3, 200, 0.8, "(100)"), (4, 300, 0.8, "(100)")],
    )
    assert ([100], 200, 4, 0.8, 1.0) in read_table(spark, output / "rules").collect()


def test_similar_movies(run):
    output = run("similar-movies {ratings} {out} --threshold 0.75 --bands 12 --rows 1")
    assert (
        read_output_text(output / "text")
        == "100, 200, 0.8\n100, 300, 0.8\n300, 400, 0.75\n"
    )


def test_similar_movies_ground_truth(run):
    output = run("all-similar-movies {ratings} {out} --threshold 0.8")
    assert read_output_text(output / "csv") == "100,200\n100,300\n"


def test_user_based(run):
    output = run("user-based {ratings} {heldout} {out} --baseline 1,1,1,1,1,0.01")
    first, second = read_output_text(output / "text").splitlines()
    assert first.startswith("1, 200, 3.94691") and second == "9, 100, 3.266666667"
    assert [row["status"] for row in report(output)] == ["more", *["less"] * 4, "more"]


def test_item_based(run):
    output = run("item-based {ratings} {heldout} {out}")
    assert "100, 300, 0.8\n" in read_output_text(output / "weights")
    assert read_output_text(output / "text").endswith("9, 100, 0.0\n")


def test_factor_model_batch_and_streaming_predictions_match(spark, run):
    output = run("factor-model {ratings} {heldout} {out} --n-factors 2 --iterations 2")
    assert {(row["n_requested"], row["n_scored"]) for row in report(output)} == {
        ("2", "1")
    }
    (line,) = read_output_text(output / "text").splitlines()
    run(
        "stream-scoring {heldout} {tmp}/live {out}/model {tmp}/restart"
        " --format csv --option header=true --catch-up"
    )
    predictions_df = read_table(spark, output.parent / "live/answers").filter("known")
    assert_rows(predictions_df.select("prediction"), [(float(line.split(", ")[2]),)])


def test_betweenness(run):
    output = run("betweenness {ratings} {out} --min-common 3")
    lines = ["(1, 2, 1.5)", "(1, 3, 1.5)", "(1, 5, 1.0)", "(2, 5, 1.5)", "(3, 5, 1.5)"]
    assert read_output_text(output / "text").splitlines() == lines


@pytest.mark.parametrize("job", ["cut-communities", "louvain-communities"])
def test_communities(run, job):
    output = run(job + " {ratings} {out} --min-common 3")
    assert read_output_text(output / "text") == "[1, 2, 3, 5]\n"
    assert report(output) == [{"n_communities": "1", "modularity": "0.0"}]


def test_load_ratings_counts_dropped_lines(spark, run, tmp_path):
    lines = [(1, 1, HEADER), (1, 2, "1,2,3,4"), (1, 3, HEADER), (2, 2, "")]
    make_df(spark, lines, LINES_SCHEMA).write.parquet(f"{tmp_path}/lines")
    output = run("load-ratings {tmp}/lines {out}")
    assert report(output) == [{"n_lines": "3", "n_dropped": "2"}]
    assert_rows(spark.read.parquet(f"{output}/table"), [(1, 2, 1, 2, 3.0, 4)])


# Synthetic posts, a rate-limit notice and a truncated line.
POST_FEED = "\n".join(
    [
        json.dumps(
            {
                "post_id": 1,
                "text": "Chess",
                "entities": {"hashtags": [{"text": "mate"}]},
            }
        ),
        json.dumps({"limit": {}}),
        json.dumps({"post_id": 2, "text": "golf"}),
        '{"post_id": 3, "te',
    ]
)
TIMED_FEED = POST_FEED.replace(
    '"post_id": 1', '"timestamp_ms": "7300000", "post_id": 1'
)
BIT_FEED = "1 1 0\n1 0 1\n"
RATING_FEED = "1,7,2.0,0\n2,7,5.0,0\n"
# Each case is (command with options, input feed, rows expected in the console output).
STREAM_CASES = [
    ("stream-averages --format csv", RATING_FEED, ["7|2|3.5"]),
    (
        "stream-signatures --format csv",
        RATING_FEED,
        [f"7|{minhash_signature({1, 2})}".replace(" ", "")],
    ),
    ("stream-bits --format text", BIT_FEED, ["0|3|0", "0|4|1", "0|6|1"]),
    ("stream-window --format text --window 4", BIT_FEED, ["0|6|2|2"]),
    ("stream-window --format text --window 100000", BIT_FEED, ["0|6|3|4"]),
    ("stream-buckets --format text", BIT_FEED, ["0|2|2", "0|4|1", "0|6|1"]),
    ("stream-late-window --format csv --window 3", "5,2,0 1\n5,1,0 1\n", ["5|2|3|2"]),
    ("stream-ingest --format json", POST_FEED, ["1|1|Chess|5|[mate]", "3|2|golf|4|[]"]),
    ("stream-ingest --format text", POST_FEED, ["1|1|Chess|5|[mate]", "3|2|golf|4|[]"]),
    ("stream-stats --format json --terms chess", POST_FEED, ["1|5.0|5.0"]),
    ("stream-hashtags --format json", POST_FEED, ["mate|1"]),
    ("stream-trends --format json", TIMED_FEED, ["7200|1|mate|1|0"]),
    ("stream-sample --format json", POST_FEED, ["1|Chess", "2|golf"]),
    ("stream-report --format json --terms chess golf", POST_FEED, ["1|mate|1|2|4.5"]),
]


@pytest.mark.parametrize(
    "command, feed, rows", STREAM_CASES, ids=[case[0] for case in STREAM_CASES]
)
def test_stream_commands_read_files(spark, run, tmp_path, capsys, command, feed, rows):
    (tmp_path / "feed").write_text(feed)
    name, options = command.split(" ", 1)
    output = run(name + " {tmp}/feed {out} {tmp}/restart --catch-up " + options)
    stdout = capsys.readouterr().out.replace(" ", "")
    assert all(f"|{row}|" in stdout for row in rows), stdout
    if name == "stream-ingest":
        assert_rows(
            read_table(spark, output / "quarantine").select("line_id"), [(2,), (4,)]
        )


def test_backlog_uses_bounded_batches_and_ids_continue_after_restart(
    spark, run, tmp_path, monkeypatch
):
    monkeypatch.setattr("reelmine.sources.streams.BATCH_BYTES_PER_CORE", 1)
    (tmp_path / "feed").mkdir()
    for names in ("ab", "c"):
        for name in names:
            (tmp_path / "feed" / name).write_text(POST_FEED)
        output = run(
            "stream-ingest {tmp}/feed {out} {tmp}/restart --catch-up --format json"
        )
    expected = [(batch, 4 * batch + line) for batch in range(3) for line in (1, 3)]
    assert_rows(
        read_table(spark, output / "posts").select("batch_id", "line_id"), expected
    )


def test_late_window_requires_line_numbers(run, tmp_path):
    (tmp_path / "feed").write_text(BIT_FEED)
    with pytest.raises(ValueError, match="line_no"):
        run(
            "stream-late-window {tmp}/feed {out} {tmp}/restart --catch-up --format text"
        )


def test_ingest_folder_upserts_latest_ratings(spark, tmp_path):
    history = [(1, 10, 1.0, 5), (1, 20, 1.0, 9), (2, 10, 1.0, None), (3, 10, None, 1)]
    make_df(spark, history, f"{RATINGS_SCHEMA}, rated_at BIGINT").write.parquet(
        f"{tmp_path}/history"
    )

    def ingest(folder, files):
        (tmp_path / folder).mkdir(exist_ok=True)
        for name, lines in files.items():
            (tmp_path / folder / name).write_text("\n".join([HEADER, *lines]))
        paths = (f"{tmp_path}/{name}" for name in (folder, "store", "history"))
        return ingest_folder(spark, *paths)

    first_batch = {
        "7.csv": ["1,10,2,5", "1,20,2,8", "2,10,2,0", "made-up damage", HEADER],
        "8.csv": [],
    }
    expected = [(1, 10, 2.0, 5, 7), (1, 20, 1.0, 9, None), (2, 10, 2.0, 0, 7)]
    result = ingest("monday", first_batch)
    assert_rows(result.rows, expected)
    assert_rows(result.report, [(5, 2)])
    second_batch = {"ratings-9.csv": ["1,10,0.5,5", "1,10,1.5,5", "4,10,9,", ",10,3,1"]}
    expected = [(1, 10, 1.5, 5, 9), *expected[1:], (4, 10, 9.0, None, 9)]
    assert_rows(ingest("tuesday", second_batch).rows, expected)
    assert_rows(ingest("monday", first_batch).rows, expected)


def test_average_store_merge_is_idempotent_per_file(spark, tmp_path):
    first_batch = [
        (1, 1, HEADER),
        (1, 2, "1,10,5,0"),
        (1, 3, ",20,7.5,0"),
        (1, 4, "1,10,,0"),
    ]
    second_batch = [(2, 1, HEADER), (2, 2, "1,10,3,0"), (3, 1, HEADER)]
    AverageStore(spark, str(tmp_path)).store_history(
        make_df(spark, [(1, 10, 1.0), (1, 30, None)], RATINGS_SCHEMA)
    )
    batches = [first_batch, first_batch, first_batch + second_batch, second_batch]
    applied_counts = [
        AverageStore(spark, str(tmp_path)).merge(make_df(spark, rows, LINES_SCHEMA))
        for rows in batches
    ]
    assert applied_counts == [1, 0, 2, 0]
    assert_rows(
        AverageStore(spark, str(tmp_path)).averages(),
        [(10, 3, 2, 3.0), (20, 1, 1, 7.5)],
    )

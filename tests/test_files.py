import csv

import pytest
from pyspark.sql import functions as F

from reelmine.sources import lines, readers, writers
from reelmine.sources.streams import parse_posts
from tests.helpers import (
    RATINGS_SCHEMA,
    assert_rows,
    make_df,
    list_part_files,
    read_output_text,
)

# The malformed lines in this file are synthetic test data.
RATING_LINES = {
    "1,2,3.5,4": (1, 2, 3.5, 4, True),
    " -1 , 007 ,9,": (-1, 7, 9.0, None, True),
    ",,,": (None, None, None, None, True),
    "-9223372036854775808,1,-0.25,0": (-(2**63), 1, -0.25, 0, True),
    "9223372036854775808,1,1,1": (None, 1, 1.0, 1, False),
    "": (None, None, None, None, False),
    "7": (7, None, None, None, False),
    "1,2,3,4,5": (1, 2, 3.0, 4, False),
    "1,2,NaN,4": (1, 2, None, 4, False),
    "+1,2.0,1e1,\t4": (None, None, None, None, False),
    '"1",2,3.,4\r': (None, 2, None, None, False),
    "١,2,.5,4": (None, 2, None, 4, False),
}
TAG_LINES = {
    "1,2, plain ,3": (1, 2, " plain ", 3),
    '1,2,"a, ""b""",3': (1, 2, 'a, "b"', 3),
    '" 1 ","",007,': (1, None, "007", None),
    '1,2,it"s \\,3': (1, 2, 'it"s \\', 3),
    '1,2,"",3': (1, 2, None, 3),
    '1,2, "x",3': (1, 2, ' "x"', 3),
    '1,2,"' + 'x""' * 20_000 + '",3': (1, 2, 'x"' * 20_000, 3),
    '1,2,"open,3': None,
    '1,2,"x" ,3': None,
    "1,2,a,b,3": None,
    "one,2,a,3": None,
    "": None,
}


def make_numbered_lines_df(spark, raw_lines):
    return make_df(spark, enumerate(raw_lines), "n INT, raw_line STRING")


def test_rating_lines_are_parsed_strictly(spark):
    expected = [
        (n, *values, None if is_valid else text)
        for n, (text, (*values, is_valid)) in enumerate(RATING_LINES.items())
    ]
    assert_rows(
        lines.parse_ratings(make_numbered_lines_df(spark, RATING_LINES)), expected
    )
    assert_rows(
        lines.parse_interactions(make_numbered_lines_df(spark, RATING_LINES)),
        [row[:4] for row in expected if None not in row[1:3]],
    )


def test_parse_tags_follows_csv_quoting_rules(spark):
    valid_df = lines.filter_well_formed(
        lines.parse_tags(make_numbered_lines_df(spark, TAG_LINES))
    )
    assert_rows(
        valid_df,
        [(n, *values) for n, values in enumerate(TAG_LINES.values()) if values],
    )


def test_type_inference_widens_column_types(spark):
    rows = [
        (1, "1,2147483648,1.5,"),
        (1, "-2147483648,1,1, "),
        (1, "x"),
        (2, f"x,{10**19},1,1"),
    ]
    types_df = lines.infer_column_types(
        make_df(spark, rows, "file_id BIGINT, raw_line STRING")
    )
    first_file_types = [("int", 2), ("bigint", 2), ("double", 2), ("string", 0)]
    second_file_types = [("string", 1), ("double", 1), ("int", 1), ("int", 1)]
    assert_rows(
        types_df,
        [
            (file_id, n, *entry)
            for file_id, column_types in ((1, first_file_types), (2, second_file_types))
            for n, entry in enumerate(column_types, 1)
        ],
    )


def test_readers_skip_header_of_each_csv_file(spark, tmp_path):
    (tmp_path / "one.csv").write_text("9,9,9,9\n1,2,3.5,4\n5,6\nbroken\n")
    (tmp_path / "two.csv").write_text("userId,movieId,rating,timestamp\r\n7,8,1,2\r\n")
    assert_rows(readers.read_ratings(spark, str(tmp_path)), [(1, 2, 3.5), (7, 8, 1.0)])
    interactions_df = readers.read_interactions(spark, str(tmp_path))
    assert_rows(interactions_df, [(1, 2, 3.5), (5, 6, None), (7, 8, 1.0)])


def test_read_ratings_detects_parquet_directory(spark, tmp_path):
    make_df(spark, [(1, 2, 3.0)], RATINGS_SCHEMA).write.parquet(f"{tmp_path}/ratings")
    assert_rows(readers.read_ratings(spark, f"{tmp_path}/ratings"), [(1, 2, 3.0)])


def test_read_csv_with_inferred_or_explicit_schema(spark, tmp_path):
    path = tmp_path / "any.csv"
    path.write_text('id,name\n1,"a, ""b"""\n2\n')
    assert_rows(readers.read_csv(spark, str(path)), [(1, 'a, "b"'), (2, None)])
    valid_df = readers.read_csv(
        spark, str(path), "id INT, name STRING", drop_malformed=True
    )
    assert_rows(valid_df, [(1, 'a, "b"')])


@pytest.mark.parametrize("single_file", [False, True])
def test_sorted_csv_round_trips_special_characters(spark, tmp_path, single_file):
    tags = [
        "a,b",
        'say "hi"',
        "back\\slash",
        '\\"',
        "end,\\",
        " padded ",
        "🎬",
        "～",
        "#x",
        "007",
    ]
    df = make_df(spark, [(tag, 1.5) for tag in tags], "tag STRING, value DOUBLE")
    writers.write_sorted_csv(
        df, f"{tmp_path}/csv", F.desc("tag"), single_file=single_file
    )
    parts = [
        part.read_text().splitlines() for part in list_part_files(tmp_path / "csv")
    ]
    written_tags = [row["tag"] for part in parts for row in csv.DictReader(part)]
    assert written_tags == sorted(tags, key=str.encode, reverse=True)
    assert_rows(
        readers.read_csv(spark, f"{tmp_path}/csv", "tag STRING, value DOUBLE"),
        df.collect(),
    )


def test_scored_pairs_round_trip_exactly(spark, tmp_path):
    pairs = [(-5, 10, 1e-7), (9, 40, 1 / 3), (10, 2**62, -0.1)]
    df = make_df(spark, reversed(pairs), "x BIGINT, y BIGINT, weight DOUBLE")
    writers.write_scored_pairs(df, f"{tmp_path}/pairs")
    assert (
        read_output_text(tmp_path / "pairs").splitlines()[1]
        == "9, 40, 0.3333333333333333"
    )
    assert (
        sorted(
            map(tuple, readers.read_pair_scores(spark, f"{tmp_path}/pairs").collect())
        )
        == pairs
    )
    assert writers.format_scored_pairs(df, True).first().line == f"(10, {2**62}, -0.1)"


@pytest.fixture
def itemsets(spark):
    return make_df(
        spark,
        [([10, 11],), ([9, 40],), ([10],), ([9],), ([-1],)],
        "items ARRAY<BIGINT>",
    )


@pytest.fixture
def partition(spark):
    return make_df(
        spark, [(10, -4), (9, -4), (-4, -4), (3, 3)], "vertex BIGINT, community BIGINT"
    )


def test_reports_are_sorted_numerically(itemsets, partition, tmp_path):
    writers.write_itemsets(itemsets, f"{tmp_path}/sets")
    writers.write_communities(partition, f"{tmp_path}/groups")
    assert (
        read_output_text(tmp_path / "sets")
        == "(-1), (9), (10)\n\n(9, 40), (10, 11)\n\n"
    )
    assert read_output_text(tmp_path / "groups") == "[-4, 9, 10]\n[3]\n"


@pytest.mark.parametrize("part_entries", [1, 2])
def test_lists_stay_on_one_line_regardless_of_part_size(
    itemsets, partition, tmp_path, monkeypatch, part_entries
):
    monkeypatch.setattr(writers, "PART_ENTRIES", part_entries)
    writers.write_itemsets(itemsets, f"{tmp_path}/sets")
    writers.write_communities(partition, f"{tmp_path}/groups")
    assert (
        read_output_text(tmp_path / "sets")
        == "(-1), (9), (10)\n\n(9, 40), (10, 11)\n\n"
    )
    assert read_output_text(tmp_path / "groups") == "[-4, 9, 10]\n[3]\n"
    assert_rows(
        writers.format_communities(partition), [(-4, 3, "[-4, 9, 10]"), (3, 1, "[3]")]
    )
    expected = [(1, 3, "(-1), (9), (10)"), (2, 2, "(9, 40), (10, 11)")]
    assert_rows(writers.format_itemsets(itemsets), expected)


def test_parse_posts_accepts_only_well_formed_json_posts(spark):
    posts = {
        '{"text":"\\ud83c\\udfae\\n","other":[1],"post_id":9007199254740993}': (
            2**53 + 1,
            "🎮\n",
        ),
        ' {"post_id":2,"entities":null} ': (2, None),
    }
    valid_json = '{"post_id":5,"other":[1],"text":"a\\"b","entities":{"hashtags":[{"text":"c"}]}}'
    invalid_lines = [
        "",
        '{"limit":{"track":3}}',
        '{"delete":{"post_id":4}}',
        '{"post_id":null}',
        *(valid_json[:end] for end in range(1, len(valid_json))),
        '{"post_id":5,"text":bare}',
        '{"post_id":5,"text":"\\x"}',
        '{"post_id":5}}',
        '{"post_id":5} trailing',
        '{"post_id":5},{"post_id":6}',
        '{"post_id":5}],"x":[1',
        '{"post_id":6}],"complete":true} junk',
        '{}],"posts":[{},{"post_id":7}',
        '{"post_id":8},{}]} junk',
        '[{"post_id":5}]',
        "{'post_id':5}",
        "null",
    ]
    parsed_df = parse_posts(make_numbered_lines_df(spark, [*posts, *invalid_lines]))
    assert parsed_df.count() == len(posts) + len(invalid_lines)
    assert_rows(
        parsed_df.filter("post IS NOT NULL").select("post.post_id", "post.text"),
        posts.values(),
    )

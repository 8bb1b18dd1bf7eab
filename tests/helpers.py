"""Helpers for building test DataFrames and comparing results."""

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

RATINGS_SCHEMA = "user_id BIGINT, movie_id BIGINT, rating DOUBLE"
PAIRS_SCHEMA = "user_id BIGINT, movie_id BIGINT"
EDGES_SCHEMA = "a BIGINT, b BIGINT"
EXTREME_IDS = [0, -1, 2**63 - 1, -(2**63), 2**40]

# Five users' ratings of four movies, small enough to verify by hand.
SAMPLE_RATINGS = [
    (user, movie, float(rating))
    for user, user_ratings in {
        1: {100: 4, 200: 4, 300: 5, 400: 5},
        2: {100: 4, 200: 2, 300: 1},
        3: {100: 3, 300: 2, 400: 4},
        4: {100: 4, 200: 4},
        5: {100: 2, 200: 1, 300: 3, 400: 5},
    }.items()
    for movie, rating in user_ratings.items()
]


def make_arrow_table(data, schema):
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in data]
    return pa.Table.from_pylist(records, to_arrow_schema(struct_type))


def make_df(spark, data, schema):
    return spark.createDataFrame(make_arrow_table(data, schema), schema)


def make_members_df(spark, sets):
    data = [
        (set_id, element) for set_id, elements in sets.items() for element in elements
    ]
    return make_df(spark, data, "set_id BIGINT, element BIGINT")


def make_skewed_sets(seed, n_sets=30, n_elements=24):
    """Generate sets with skewed element frequencies, plus a full set, duplicates and singletons."""
    rng = random.Random(seed)
    elements = (EXTREME_IDS + list(range(1, n_elements)))[:n_elements]
    sets = {
        set_id: {
            x
            for rank, x in enumerate(elements)
            if rng.random() < 0.1 + 0.8 / (1 + rank / 2)
        }
        for set_id in (EXTREME_IDS + list(range(1, n_sets)))[:n_sets]
    }
    sets.update(
        {900: set(elements), 901: sets[1], 902: sets[1], 903: {0}, 904: {0}, 905: {77}}
    )
    return {set_id: members for set_id, members in sets.items() if members}


def _normalize_value(value):
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return value


def _sort_key(value):
    if isinstance(value, tuple):
        return 1, tuple(map(_sort_key, value))
    if value is None:
        return 0, 0
    return 1, round(value, 6) if isinstance(value, float) else value


def _is_close(left, right):
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=2e-9)
    return left == right


def assert_rows(actual, expected):
    """Assert that rows match in any order, comparing floats to nine digits."""
    actual = actual.collect() if hasattr(actual, "collect") else actual
    actual, expected = (
        sorted(map(_normalize_value, rows), key=_sort_key)
        for rows in (actual, expected)
    )
    differences = [
        (left, right)
        for left, right in zip(actual, expected)
        if not _is_close(left, right)
    ]
    assert not differences, f"{len(differences)} rows differ, first {differences[:3]}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def list_part_files(folder):
    return sorted(Path(folder).glob("part-*"))


def read_table_columns(folder):
    """Return the column names of each Parquet table under ``folder``."""
    file_by_table = {file.parent: file for file in Path(folder).rglob("part-*.parquet")}
    return sorted(pq.read_schema(file).names for file in file_by_table.values())


def read_output_text(folder):
    return "".join(part.read_text() for part in list_part_files(folder))


def make_edge_case_bit_lines(seed):
    """Feeds that are long, short, sparse or stuck, with gaps, copies and made-up damaged lines."""
    rng, lines = random.Random(seed), []
    for feed, (n_lines, p_one) in {
        7: (60, 0.6),
        -1: (12, 1),
        0: (8, 0),
        2**40: (25, 0.1),
    }.items():
        for line_no in sorted(rng.sample(range(-5, 100), n_lines)):
            n_bits = rng.choice([1, 3, 10, 10, 75])
            lines.append(
                (
                    feed,
                    line_no,
                    " ".join(rng.choices("01", [1 - p_one, p_one], k=n_bits)),
                )
            )
    malformed = ["", "1  1 ", None, "1\t1 11 x 1 é", " "]
    lines += [
        (feed, 100 + i, text) for feed in (7, 3) for i, text in enumerate(malformed)
    ]
    return [*lines, *lines[::7], (4, 1, None), (5, 2**62, "1")]


def make_nested_post(post_id, text, hashtags=None, full_text=None):
    entities = (
        None if hashtags is None else {"hashtags": [{"text": tag} for tag in hashtags]}
    )
    return (
        post_id,
        text,
        None if full_text is None else {"full_text": full_text},
        entities,
    )


def make_edge_case_posts(seed, n_posts=60):
    """Generate posts with mixed Unicode scripts, missing text or entities, and duplicates."""
    rng = random.Random(seed)
    words = [
        "GAMES",
        "endgames",
        "California",
        "100%",
        "a_b",
        "ВАБОРА",
        "🎮",
        "#",
        "plain",
    ]
    posts = [
        make_nested_post(
            2**53 + i,
            rng.choice([None, *[" ".join(rng.choices(words, k=3))] * 5]),
            rng.choice(
                [None, *[rng.choices(["a", "A", "é", "b", "c", "d", None], k=3)] * 3]
            ),
            rng.choice([None, None, None, "", " ".join(rng.choices(words, k=9))]),
        )
        for i in range(n_posts)
    ]
    return posts + posts[::3]

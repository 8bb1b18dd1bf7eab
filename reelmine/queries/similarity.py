"""Exact and approximate Jaccard similarity queries for movies and users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmine.functions.hashing import (
    MINHASH_COEFFICIENTS,
    MINHASH_MODULUS,
    affine_hashes,
)
from reelmine.jobs import patterns
from reelmine.operators.ratings import training_set
from reelmine.operators.set_table import SetTable
from reelmine.operators.similarity import banding, jaccard, minhash, overlap
from reelmine.operators.similarity.copies import Copies
from reelmine.operators.similarity.nearest import nearest_sets
from reelmine.plans.concurrency import run_concurrently
from reelmine.plans.staging import scratch_path, stage, tidy, write_table
from reelmine.queries.common import (
    PAIRS_CTE,
    TRAINING_CTE,
    linked_movies,
    movie_sets,
    rename_pair_columns,
    user_sets,
)
from reelmine.sources.readers import read_table, table_path

BAND_COUNTS = (12, 6, 4, 3)
ACTIVE_USER_MOVIES = 20

LINKS_CTE = """links AS (
    SELECT DISTINCT least(movie_a, movie_b) AS movie_a, greatest(movie_a, movie_b) AS movie_b
    FROM movie_links WHERE movie_a <> movie_b)"""


def audiences_cte(table: str) -> str:
    """Build CTEs for movie overlaps, signatures and LSH candidates, prefixed with ``table``."""
    hashes = ", ".join(
        f"({n}, {a}, {b})" for n, (a, b) in enumerate(MINHASH_COEFFICIENTS)
    )
    modulus = MINHASH_MODULUS
    return f"""
{table}_sizes AS (SELECT movie_id, count(*) AS n FROM {table} GROUP BY ALL),
{table}_overlaps AS (
    SELECT x.movie_id AS movie_a, y.movie_id AS movie_b, count(*) AS n_common,
           count(*) / (x.n + y.n - count(*)) AS similarity
    FROM (FROM {table} JOIN {table}_sizes USING (movie_id)) x
    JOIN (FROM {table} JOIN {table}_sizes USING (movie_id)) y USING (user_id)
    WHERE x.movie_id < y.movie_id GROUP BY x.movie_id, y.movie_id, x.n, y.n),
{table}_similar AS (SELECT * FROM {table}_overlaps WHERE similarity >= 0.5),
{table}_hashes AS (
    SELECT movie_id, place,
           min(((a * user_id::HUGEINT + b) % {modulus} + {modulus}) % {modulus})::BIGINT AS value
    FROM {table}, (VALUES {hashes}) hashes(place, a, b) GROUP BY ALL),
{table}_bands AS (
    SELECT movie_id, bands, place * bands // 12 AS band, list(value ORDER BY place) AS bucket
    FROM (SELECT *, unnest({list(BAND_COUNTS)}) AS bands FROM {table}_hashes) GROUP BY ALL),
{table}_candidates AS (
    SELECT bands, x.movie_id AS movie_a, y.movie_id AS movie_b, count(*)::INT AS n_bands
    FROM {table}_bands x JOIN {table}_bands y USING (bands, band, bucket)
    WHERE x.movie_id < y.movie_id GROUP BY ALL),
{table}_found AS (
    SELECT movie_a, movie_b, similarity
    FROM {table}_similar JOIN {table}_candidates USING (movie_a, movie_b) WHERE bands = 6)"""


AUDIENCES_CTE = f"{PAIRS_CTE}, {audiences_cte('pairs')}"


def _precision_recall_sql(predicted_table: str, truth_table: str) -> str:
    return f"""
SELECT count(*) FILTER (f.movie_a = t.movie_a) AS tp, count(*) FILTER (t.movie_a IS NULL) AS fp,
       count(*) FILTER (f.movie_a IS NULL) AS fn,
       tp / nullif(tp + fp, 0) AS "precision", tp / nullif(tp + fn, 0) AS recall
FROM {predicted_table} f FULL JOIN {truth_table} t ON f.movie_a = t.movie_a AND f.movie_b = t.movie_b"""


def _signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MinHash signatures without deduplicating: duplicates do not affect the minimum."""
    memberships = read_table(spark, data_dir, "ratings").selectExpr(
        "movie_id AS set_id", "user_id AS element"
    )
    return minhash.minhash_signatures(memberships.dropna(), affine_hashes())


def _count_similar_pairs(audiences: SetTable, duplicates: Copies) -> DataFrame:
    return duplicates.count_pairs(
        overlap.jaccard_pairs(duplicates.representatives(audiences)), audiences
    )


@tidy
def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movie pairs by MinHash LSH, verify Jaccard similarity >= 0.5 and write them as text."""
    output_path = scratch_path(spark, "similar-movies")
    return patterns.similar_movies(
        spark, table_path(data_dir, "ratings"), output_path
    ).rows


@tidy
def exact_similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all movie pairs with Jaccard similarity >= 0.5 and write a ground-truth CSV."""
    output_path = scratch_path(spark, "ground-truth")
    return patterns.all_similar_movies(
        spark, table_path(data_dir, "ratings"), output_path
    ).rows


EXACT_SIMILAR_MOVIES_SQL = f"WITH {AUDIENCES_CTE} SELECT * FROM pairs_similar"


@tidy
def minhash_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a 12-value MinHash signature of each movie's audience."""
    signatures = _signatures(spark, data_dir).selectExpr(
        "set_id AS movie_id", "signature"
    )
    return write_table(signatures, scratch_path(spark, "signatures"))


MINHASH_SIGNATURES_SQL = f"""
WITH {AUDIENCES_CTE}
SELECT movie_id, list(value ORDER BY place) AS signature FROM pairs_hashes GROUP BY ALL"""


@tidy
def lsh_candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unverified movie pairs whose signatures match in at least one of six LSH bands."""
    candidates = minhash.lsh_candidates(_signatures(spark, data_dir))
    return rename_pair_columns(candidates.select("a", "b", "n_bands"), "movie")


LSH_CANDIDATE_PAIRS_SQL = f"""
WITH {AUDIENCES_CTE} SELECT movie_a, movie_b, n_bands FROM pairs_candidates WHERE bands = 6"""


@tidy
def lsh_band_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report candidate counts, similar pairs found and recall for 12, 6, 4 and 3 LSH bands."""
    audiences = movie_sets(spark, data_dir)
    signatures, duplicates = run_concurrently(
        spark,
        lambda: stage(minhash.minhash_signatures(audiences.members(), affine_hashes())),
        lambda: Copies.of(audiences),
    )
    return banding.sweep_bands(
        signatures, _count_similar_pairs(audiences, duplicates), BAND_COUNTS
    )


LSH_BAND_SWEEP_SQL = f"""
WITH {AUDIENCES_CTE}
SELECT bands, count(n_bands) AS n_candidates, count(similarity) AS n_found,
       n_found / nullif((SELECT count(*) FROM pairs_similar), 0) AS recall
FROM (SELECT unnest({list(BAND_COUNTS)}) AS bands) LEFT JOIN pairs_candidates USING (bands)
LEFT JOIN pairs_similar USING (movie_a, movie_b) GROUP BY bands"""


@tidy
def linked_movie_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact Jaccard similarity of each editor-linked movie pair."""
    scored_pairs = jaccard.score_pairs(
        linked_movies(spark, data_dir), movie_sets(spark, data_dir)
    )
    return scored_pairs.toDF(
        "movie_a", "movie_b", "n_a", "n_b", "n_common", "similarity"
    )


LINKED_MOVIE_JACCARD_SQL = f"""
WITH {AUDIENCES_CTE}, {LINKS_CTE}
SELECT *, n_common / nullif(n_a + n_b - n_common, 0) AS similarity FROM (
    SELECT movie_a, movie_b, coalesce(x.n, 0) AS n_a, coalesce(y.n, 0) AS n_b,
           coalesce(n_common, 0) AS n_common
    FROM links LEFT JOIN pairs_overlaps USING (movie_a, movie_b)
    LEFT JOIN pairs_sizes x ON x.movie_id = movie_a
    LEFT JOIN pairs_sizes y ON y.movie_id = movie_b)"""


@tidy
def estimated_link_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Jaccard similarity of linked movies from 256 hashes per movie."""
    estimates = minhash.estimate_jaccard(
        linked_movies(spark, data_dir), movie_sets(spark, data_dir)
    )
    return rename_pair_columns(estimates, "movie")


@tidy
def lsh_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall of training-set LSH pairs against exact pairs of all ratings."""
    training = training_set(
        read_table(spark, data_dir, "ratings"),
        read_table(spark, data_dir, "heldout_pairs"),
    )
    train_audiences, audiences = run_concurrently(
        spark,
        lambda: SetTable.of(stage(training), "movie_id", "user_id"),
        lambda: movie_sets(spark, data_dir),
    )
    duplicates = Copies.of(train_audiences, audiences)

    def count_lsh_pairs() -> DataFrame:
        pairs = minhash.similar_sets(
            duplicates.representatives(train_audiences), hashes=affine_hashes()
        )
        return duplicates.count_pairs(pairs, train_audiences)

    predicted, ground_truth = run_concurrently(
        spark, count_lsh_pairs, lambda: _count_similar_pairs(audiences, duplicates)
    )
    return jaccard.pair_precision_recall(predicted, ground_truth)


LSH_PRECISION_RECALL_SQL = f"""
WITH {AUDIENCES_CTE}, {TRAINING_CTE}, {audiences_cte("training")}
{_precision_recall_sql("training_found", "pairs_similar")}"""


@tidy
def link_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall of similar movie pairs against editor-curated links."""
    audiences = movie_sets(spark, data_dir)
    duplicates = Copies.of(audiences)
    links = duplicates.group_pairs(linked_movies(spark, data_dir))
    return jaccard.pair_precision_recall(
        _count_similar_pairs(audiences, duplicates), links
    )


LINK_PRECISION_RECALL_SQL = f"""
WITH {AUDIENCES_CTE}, {LINKS_CTE} {_precision_recall_sql("pairs_similar", "links")}"""


@tidy
def nearest_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's five nearest neighbours by Jaccard similarity of their audiences."""
    neighbours = nearest_sets(movie_sets(spark, data_dir))
    return neighbours.toDF("movie_id", "rank", "neighbour_id", "similarity")


NEAREST_MOVIES_SQL = f"""
WITH {AUDIENCES_CTE}
SELECT movie_id, row_number() OVER (
           PARTITION BY movie_id ORDER BY similarity DESC, neighbour_id)::INT AS rank,
       neighbour_id, similarity
FROM (SELECT unnest([movie_a, movie_b]) AS movie_id, unnest([movie_b, movie_a]) AS neighbour_id,
             similarity FROM pairs_overlaps)
QUALIFY rank <= 5"""


@tidy
def similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs with Jaccard similarity >= 0.5 among users who rated at least 20 movies.

    Popular movies skew the MinHash buckets of users, so the exact join is cheaper here and has
    no false negatives.
    """
    active_users = user_sets(spark, data_dir).at_least(ACTIVE_USER_MOVIES)
    return rename_pair_columns(
        overlap.jaccard_pairs(active_users).drop("n_common"), "user"
    )


SIMILAR_USERS_SQL = f"""
WITH {PAIRS_CTE},
active AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS n FROM pairs
    QUALIFY n >= {ACTIVE_USER_MOVIES})
SELECT x.user_id AS user_a, y.user_id AS user_b, count(*) / (x.n + y.n - count(*)) AS similarity
FROM active x JOIN active y USING (movie_id) WHERE x.user_id < y.user_id
GROUP BY x.user_id, y.user_id, x.n, y.n HAVING similarity >= 0.5"""

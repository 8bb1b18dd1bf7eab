"""Term matching, hashtag counts and uniform sampling for short posts.

`flatten_posts` converts nested posts to the flat schema that the other operators expect.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmine.functions.hashing import sampling_priority
from reelmine.functions.text import lower_case, post_body, post_hashtags
from reelmine.plans.ordering import top_per_group, top_rows
from reelmine.plans.skew import tiled_join
from reelmine.plans.staging import stage, stage_with_count, stage_with_metrics

SAMPLE_SIZE = 100
TOP_HASHTAGS = 5
# Up to this many terms are inlined and checked individually. Longer lists use a prefix join.
MAX_INLINE_TERMS = 1_000
_TERM_KEY_LENGTH = 3
# Candidate rows kept per requested sample row, to allow for duplicates.
_OVERSAMPLING_FACTOR = 3


def flatten_posts(posts: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``post_id, body, n_chars, n_bytes, hashtags`` for every row. Supports streaming."""
    flattened = posts.select(
        *extra_cols,
        "post_id",
        post_body().alias("body"),
        post_hashtags().alias("hashtags"),
    )
    return flattened.selectExpr(
        *extra_cols,
        "post_id",
        "body",
        "bigint(length(body)) AS n_chars",
        "bigint(octet_length(body)) AS n_bytes",
        "hashtags",
    )


def _with_lowercase_body(posts: DataFrame) -> DataFrame:
    """Add ``lowered`` via a generator so Spark evaluates it once per row, not once per term."""
    return posts.select(
        "*", F.explode(F.array(lower_case(F.col("body")))).alias("lowered")
    )


def filter_by_terms(posts: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Return the rows whose body contains any term, ignoring case. Supports streaming."""
    conditions = (
        F.col("lowered").contains(lower_case(F.lit(term))) for term in terms if term
    )
    return (
        _with_lowercase_body(posts)
        .filter(reduce(or_, conditions, F.lit(False)))
        .drop("lowered")
    )


def match_terms(posts: DataFrame, terms: DataFrame) -> DataFrame:
    """Return one row per row of ``posts`` and matching term, adding the lowercased ``term``.

    Terms match as literal substrings. Null, empty and duplicate terms are ignored.
    """
    unique = (
        terms.filter("term != ''")
        .select(lower_case(F.col("term")).alias("term"))
        .distinct()
    )
    inline_terms = [row.term for row in unique.limit(MAX_INLINE_TERMS + 1).collect()]
    lowered = _with_lowercase_body(posts)
    if len(inline_terms) <= MAX_INLINE_TERMS:
        candidates = lowered.withColumn(
            "term", F.explode(F.lit(inline_terms).cast("ARRAY<STRING>"))
        )
    else:
        ngrams_at = f"transform(sequence(1, {_TERM_KEY_LENGTH}), n -> substr(lowered, start, n))"
        all_ngrams = f"transform(sequence(1, length(lowered)), start -> {ngrams_at})"
        distinct_ngrams = f"array_distinct(flatten({all_ngrams}))"
        candidates = tiled_join(
            lowered.selectExpr("*", f"explode({distinct_ngrams}) AS piece"),
            stage(
                unique.selectExpr("term", f"left(term, {_TERM_KEY_LENGTH}) AS piece")
            ),
            "piece",
        )
    return candidates.filter("contains(lowered, term)").select(*posts.columns, "term")


def terms_by_post(posts: DataFrame, terms: DataFrame) -> DataFrame:
    """Return ``post_id, terms`` for each matching post, with its terms in ascending order."""
    matches = match_terms(posts.select("post_id", "body"), terms)
    return matches.groupBy("post_id").agg(
        F.expr("sort_array(collect_set(term)) AS terms")
    )


def hashtag_counts(posts: DataFrame, *group_cols: str) -> DataFrame:
    """Return ``hashtag, n``, counting every occurrence. Supports streaming."""
    occurrences = posts.selectExpr(*group_cols, "explode(hashtags) AS hashtag")
    return occurrences.groupBy(*group_cols, "hashtag").agg(F.expr("count(*) AS n"))


def get_top_hashtags(counts: DataFrame, k: int = TOP_HASHTAGS) -> DataFrame:
    """Return ``rank, hashtag, n`` for the top ``k`` counts, breaking ties by hashtag."""
    return top_rows(counts, [F.desc("n"), "hashtag"], k).select("rank", "hashtag", "n")


def uniform_sample(
    df: DataFrame, key: str, k: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Sample the ``k`` distinct rows with the lowest key hashes (bottom-k sampling).

    Rows that share a key must be exact duplicates. The result is distributed like a reservoir
    sample (Cohen and Kaplan, 2007), but is deterministic and mergeable: sampling a union equals
    sampling the union of its parts' samples. Each task keeps only its lowest-hashing rows. All
    distinct keys are shuffled only if duplicates leave too few candidates.
    """
    priority = sampling_priority(key, seed)
    n_candidates = _OVERSAMPLING_FACTOR * k
    candidates, metrics = stage_with_metrics(
        df.withColumn("priority", priority).orderBy("priority").limit(n_candidates),
        suffice=f"count(*) < {n_candidates} OR size(collect_set({key})) >= {k}",
    )
    if metrics["suffice"]:
        return candidates.distinct().orderBy("priority").limit(k).drop("priority")
    sample_keys = df.select(key).distinct().withColumn("priority", priority)
    sample_keys = sample_keys.orderBy("priority").limit(k).select(key)
    return df.join(F.broadcast(sample_keys), key, "left_semi").distinct()


def sample_report(
    sample: DataFrame,
    n_seen: Column,
    k: int = TOP_HASHTAGS,
    in_characters: bool = False,
) -> DataFrame:
    """Summarise a sample as one ``n_seen, avg_length, top_hashtags`` row.

    Length is measured in bytes unless ``in_characters`` is set.
    """
    length_sql = "length(body)" if in_characters else "n_bytes"
    top_tags = get_top_hashtags(hashtag_counts(sample), k)
    tag_array = top_tags.selectExpr(
        "sort_array(collect_list(struct(rank, hashtag, n)))"
    ).scalar()
    return sample.selectExpr(f"avg({length_sql}) AS avg_length").select(
        n_seen.alias("n_seen"), "avg_length", tag_array.alias("top_hashtags")
    )


def sample_reports_by_term(
    posts: DataFrame,
    terms: DataFrame,
    k: int = SAMPLE_SIZE,
    top: int = TOP_HASHTAGS,
    seed: int = 0,
) -> DataFrame:
    """Return ``term, n_seen, avg_length, top_hashtags`` from a sample of each term's matches."""
    matches = match_terms(posts, terms).select("term", "post_id", "n_bytes", "hashtags")
    # Spark applies the rank limit in each task before the shuffle. Duplicates share a rank.
    rank = F.dense_rank().over(Window.partitionBy("term").orderBy("priority"))
    with_priority = matches.withColumn("priority", sampling_priority("post_id", seed))
    samples = stage(
        with_priority.withColumn("place", rank).filter(f"place <= {k}").distinct()
    )
    top_tags = (
        top_per_group(hashtag_counts(samples, "term"), "term", "n DESC, hashtag", top)
        .groupBy("term")
        .agg(
            F.expr("sort_array(collect_list(struct(rank, hashtag))).hashtag AS leading")
        )
    )
    return (
        samples.groupBy("term")
        .agg(F.expr("avg(n_bytes) AS avg_length"))
        .join(matches.groupBy("term").agg(F.expr("count(*) AS n_seen")), "term")
        .join(top_tags, "term", "left")
        .selectExpr(
            "term",
            "n_seen",
            "avg_length",
            "coalesce(`leading`, array()) AS top_hashtags",
        )
    )


def estimate_hashtag_shares(
    posts: DataFrame, k: int = 10_000, min_share: float = 0.01, seed: int = 0
) -> DataFrame:
    """Return ``hashtag, share_estimate``, the fraction of ``k`` sampled posts with each hashtag."""
    sample, n_posts = stage_with_count(
        uniform_sample(posts.select("post_id", "hashtags"), "post_id", k, seed)
    )
    return (
        hashtag_counts(sample.selectExpr("array_distinct(hashtags) AS hashtags"))
        .selectExpr("hashtag", f"n / {max(n_posts, 1)} AS share_estimate")
        .filter(f"share_estimate >= {min_share}D")
    )

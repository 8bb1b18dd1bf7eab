"""Frequent itemset queries over movies, users and hashtags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmine.functions.text import format_itemset
from reelmine.jobs.patterns import frequent_sets, rule_recommendations
from reelmine.operators.itemsets import analysis, mining, support
from reelmine.operators.posts import flatten_posts
from reelmine.operators.set_table import SetTable
from reelmine.plans.staging import scratch_path, stage, tidy
from reelmine.queries.common import PAIRS_CTE, movie_sets, user_sets
from reelmine.sources.readers import read_table, table_path
from reelmine.sources.writers import format_itemsets

# Minimum support as a fraction of all baskets, with an absolute lower bound per item type.
MIN_SHARE = 0.005
MIN_SUPPORT = 20
MIN_HASHTAG_SUPPORT = 5
# Absolute support threshold for movie itemsets, independent of the basket count.
FIXED_SUPPORT = 120

MOVIE_BASKETS_CTE = f"""{PAIRS_CTE},
members AS (SELECT user_id AS basket, movie_id AS item FROM pairs)"""
USER_BASKETS_CTE = f"""{PAIRS_CTE},
members AS (SELECT movie_id AS basket, user_id AS item FROM pairs)"""
_ITEMSET_TEXT = "'(' || array_to_string(items, ', ') || ')'"
_LISTING = f"SELECT {_ITEMSET_TEXT} AS itemset, len(items)::INT AS size, len(baskets) AS support"


def _relative_support_sql(min_count: int) -> str:
    return f"(SELECT greatest({min_count}, ceil(count(DISTINCT basket) * {MIN_SHARE})) FROM members)"


def _frequent_sql(baskets_cte: str, min_support: int | str) -> str:
    return f"""
WITH RECURSIVE {baskets_cte},
frequent(items, baskets) AS (
    SELECT [item], list(basket) FROM members GROUP BY item HAVING count(*) >= {min_support}
    UNION ALL
    SELECT list_append(items, item), list(basket)
    FROM (SELECT items, unnest(baskets) AS basket FROM frequent) JOIN members USING (basket)
    WHERE item > items[-1] GROUP BY items, item HAVING count(*) >= {min_support})"""


FREQUENT_MOVIE_SETS_CTE = _frequent_sql(
    MOVIE_BASKETS_CTE, _relative_support_sql(MIN_SUPPORT)
)


def _mine_by_relative_support(
    rows: DataFrame, item: str, basket: str, min_count: int, max_size: int | None = None
) -> tuple[DataFrame, SetTable, int]:
    """Return the staged frequent itemsets, their source item table and the basket count."""
    items, n_baskets = support.build_item_table_with_count(rows, item, basket)
    threshold = support.to_absolute_support(n_baskets, MIN_SHARE, min_count)
    return (
        stage(mining.frequent_itemsets(items, threshold, max_size=max_size)),
        items,
        n_baskets,
    )


def _mine_movies(
    spark: SparkSession, data_dir: str, max_size: int | None = None
) -> tuple[DataFrame, SetTable, int]:
    ratings = read_table(spark, data_dir, "ratings")
    return _mine_by_relative_support(
        ratings, "movie_id", "user_id", MIN_SUPPORT, max_size
    )


def _listed(itemsets: DataFrame, *columns: str) -> DataFrame:
    return itemsets.select(
        format_itemset("items").alias("itemset"),
        F.expr("size(items) AS size"),
        *columns,
    )


def _run_movie_itemsets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings_path = table_path(data_dir, "ratings")
    output_path = scratch_path(spark, "movie-sets")
    return frequent_sets(
        spark, 1, ratings_path, MIN_SUPPORT, output_path, MIN_SHARE
    ).rows


@tidy
def frequent_movie_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine movie itemsets rated by at least 0.5% of users and write a text report."""
    return _listed(_run_movie_itemsets_job(spark, data_dir), "support")


FREQUENT_MOVIE_SETS_SQL = f"{FREQUENT_MOVIE_SETS_CTE} {_LISTING} FROM frequent"


@tidy
def frequent_user_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine user itemsets with at least 20 movies in common and write a text report."""
    ratings_path = table_path(data_dir, "ratings")
    output_path = scratch_path(spark, "user-sets")
    return _listed(
        frequent_sets(spark, 2, ratings_path, MIN_SUPPORT, output_path).rows, "support"
    )


FREQUENT_USER_SETS_SQL = (
    f"{_frequent_sql(USER_BASKETS_CTE, MIN_SUPPORT)} {_LISTING} FROM frequent"
)


@tidy
def itemset_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the `frequent_movie_sets` report and return its lines, one per itemset size."""
    return format_itemsets(_run_movie_itemsets_job(spark, data_dir))


ITEMSET_REPORT_LINES_SQL = f"""{FREQUENT_MOVIE_SETS_CTE}
SELECT len(items)::INT AS size, count(*) AS n_sets,
       string_agg({_ITEMSET_TEXT}, ', ' ORDER BY items) AS line
FROM frequent GROUP BY 1"""


@tidy
def frequent_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movies rated by at least 120 users, with their absolute and relative support."""
    pairs = (
        read_table(spark, data_dir, "ratings").select("user_id", "movie_id").dropna()
    )
    n_users = pairs.agg(F.count_distinct("user_id")).scalar()
    support_counts = (
        pairs.distinct().groupBy("movie_id").agg(F.count("*").alias("support"))
    )
    frequent_items = support_counts.filter(f"support >= {FIXED_SUPPORT}")
    return frequent_items.withColumn("share", F.col("support") / n_users)


FREQUENT_MOVIES_SQL = f"""
WITH {PAIRS_CTE}
SELECT movie_id, count(*) AS support, support / (SELECT count(DISTINCT user_id) FROM pairs) AS share
FROM pairs GROUP BY movie_id HAVING count(*) >= {FIXED_SUPPORT}"""


@tidy
def low_support_movie_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine movie itemsets with a fixed minimum support of 120, regardless of the user count."""
    itemsets = mining.frequent_itemsets(movie_sets(spark, data_dir), FIXED_SUPPORT)
    return _listed(itemsets, "support")


LOW_SUPPORT_MOVIE_SETS_SQL = (
    f"{_frequent_sql(MOVIE_BASKETS_CTE, FIXED_SUPPORT)} {_LISTING} FROM frequent"
)


@tidy
def sampled_movie_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate `frequent_movie_sets` from a sample of about 200,000 users."""
    baskets = read_table(spark, data_dir, "ratings").selectExpr(
        "user_id AS basket", "movie_id AS item"
    )
    n_baskets = support.count_baskets(baskets, "item", "basket")
    threshold = support.to_absolute_support(n_baskets, MIN_SHARE, MIN_SUPPORT)
    return _listed(
        mining.sampled_itemsets(baskets, n_baskets, threshold), "support_estimate"
    )


@tidy
def candidate_movie_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate candidate triples from frequent movie pairs and compute their exact support."""
    itemsets, movies, _ = _mine_movies(spark, data_dir, max_size=2)
    return analysis.candidates_with_support(itemsets, movies, size=3).selectExpr(
        "items[0] AS movie_a",
        "items[1] AS movie_b",
        "items[2] AS movie_c",
        "all_subsets_frequent AS all_pairs_frequent",
        "support",
    )


CANDIDATE_MOVIE_TRIPLES_SQL = f"""{FREQUENT_MOVIE_SETS_CTE},
twos AS (SELECT items[1] AS a, items[2] AS b, baskets FROM frequent WHERE len(items) = 2)
SELECT ab.a AS movie_a, ab.b AS movie_b, ac.b AS movie_c, bc.a IS NOT NULL AS all_pairs_frequent,
       len(list_intersect(ab.baskets, ac.baskets)) AS support
FROM twos ab JOIN twos ac ON ab.a = ac.a AND ab.b < ac.b
LEFT JOIN twos bc ON bc.a = ab.b AND bc.b = ac.b"""


@tidy
def apriori_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count candidate and frequent movie itemsets by size to help tune the support threshold."""
    itemsets, movies, _ = _mine_movies(spark, data_dir)
    return analysis.level_counts(itemsets, movies)


APRIORI_LEVEL_COUNTS_SQL = f"""{FREQUENT_MOVIE_SETS_CTE},
candidates AS (
    SELECT DISTINCT [item] AS items FROM members
    UNION ALL
    SELECT list_append(x.items, y.items[-1]) FROM frequent x JOIN frequent y
    ON x.items[:-2] = y.items[:-2] AND x.items[-1] < y.items[-1])
SELECT len(items)::INT AS size, count(*) AS n_candidates, count(baskets) AS n_frequent
FROM candidates LEFT JOIN frequent USING (items) GROUP BY 1"""


@tidy
def movie_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return association rules between co-rated movies with a confidence of at least 0.5."""
    itemsets, _, n_baskets = _mine_movies(spark, data_dir)
    rules = analysis.association_rules(itemsets, n_baskets, min_confidence=0.5)
    return rules.withColumn("antecedent", format_itemset("antecedent"))


MOVIE_ASSOCIATION_RULES_SQL = f"""{FREQUENT_MOVIE_SETS_CTE},
rules AS (
    SELECT items AS whole, unnest(items) AS consequent, len(baskets) AS support FROM frequent),
shares AS (
    SELECT item AS consequent, count(*) / (SELECT count(DISTINCT basket) FROM members) AS share
    FROM members GROUP BY item)
SELECT {_ITEMSET_TEXT} AS antecedent, consequent, support, support / len(baskets) AS confidence,
       confidence / share AS lift
FROM (SELECT *, [item FOR item IN whole IF item <> consequent] AS items FROM rules)
JOIN frequent USING (items) JOIN shares USING (consequent)
WHERE confidence >= 0.5"""


@tidy
def rule_based_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend unseen movies per user from `movie_association_rules`, each with its best rule."""
    ratings_path = table_path(data_dir, "ratings")
    output_path = scratch_path(spark, "rule-recommendations")
    return rule_recommendations(
        spark, ratings_path, output_path, MIN_SUPPORT, MIN_SHARE, 0.5
    ).rows


RULE_BASED_RECOMMENDATIONS_SQL = f"""{FREQUENT_MOVIE_SETS_CTE},
wholes AS (
    SELECT items AS whole, unnest(items) AS consequent, len(baskets) AS support FROM frequent),
holders AS (
    SELECT items, consequent AS item, support / len(baskets) AS confidence,
           unnest(baskets) AS basket
    FROM (SELECT *, [item FOR item IN whole IF item <> consequent] AS items FROM wholes)
    JOIN frequent USING (items) WHERE 2 * support >= len(baskets))
SELECT basket AS user_id, item AS movie_id, confidence, {_ITEMSET_TEXT} AS antecedent
FROM holders ANTI JOIN members USING (basket, item)
QUALIFY rank() OVER (PARTITION BY basket, item ORDER BY confidence DESC, len(items), items) = 1"""


@tidy
def maximal_user_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return maximal frequent itemsets of two or more users, with the movies they share."""
    users = user_sets(spark, data_dir).at_least(MIN_SUPPORT)
    itemsets = stage(
        mining.maximal_frequent_itemsets(users, MIN_SUPPORT).filter("size(items) > 1")
    )
    itemsets_with_movies = (
        support.itemset_baskets(users, itemsets)
        .groupBy("items")
        .agg(
            F.expr("count(*) AS support"),
            F.expr("sort_array(collect_list(basket)) AS movie_ids"),
        )
    )
    return _listed(itemsets_with_movies, "support", "movie_ids")


MAXIMAL_USER_SETS_SQL = f"""{_frequent_sql(USER_BASKETS_CTE, MIN_SUPPORT)}
{_LISTING}, list_sort(baskets) AS movie_ids FROM frequent
WHERE len(items) > 1 AND NOT EXISTS (
    SELECT 1 FROM frequent larger
    WHERE len(larger.items) > len(frequent.items) AND list_has_all(larger.items, frequent.items))"""


@tidy
def candidate_set_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users who rated every movie in each candidate itemset."""
    candidates = read_table(spark, data_dir, "candidate_sets").withColumnRenamed(
        "movie_id", "item"
    )
    return support.itemset_support(movie_sets(spark, data_dir), candidates)


CANDIDATE_SET_SUPPORT_SQL = f"""
WITH {PAIRS_CTE},
wanted AS (SELECT DISTINCT set_id, movie_id FROM candidate_sets WHERE movie_id IS NOT NULL),
sizes AS (SELECT set_id, count(*)::INT AS size FROM wanted GROUP BY ALL),
held AS (
    SELECT set_id, user_id, count(*)::INT AS size FROM wanted JOIN pairs USING (movie_id)
    GROUP BY ALL)
SELECT set_id, size, count(user_id) AS support FROM sizes LEFT JOIN held USING (set_id, size)
GROUP BY ALL"""


@tidy
def frequent_hashtag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine hashtag itemsets that occur in at least 0.5% of the posts with hashtags."""
    posts = flatten_posts(read_table(spark, data_dir, "posts"))
    post_tags = posts.selectExpr("post_id", "explode(hashtags) AS hashtag")
    itemsets, *_ = _mine_by_relative_support(
        post_tags, "hashtag", "post_id", MIN_HASHTAG_SUPPORT
    )
    return itemsets.selectExpr(
        "array_join(items, ' ') AS itemset", "size(items) AS size", "support"
    )


HASHTAG_BASKETS_CTE = """members AS (
    SELECT DISTINCT post_id AS basket, hashtag.text AS item
    FROM (SELECT post_id, unnest(entities.hashtags) AS hashtag FROM posts)
    WHERE hashtag.text IS NOT NULL)"""
FREQUENT_HASHTAG_SETS_SQL = f"""
{_frequent_sql(HASHTAG_BASKETS_CTE, _relative_support_sql(MIN_HASHTAG_SUPPORT))}
SELECT array_to_string(items, ' ') AS itemset, len(items)::INT AS size, len(baskets) AS support
FROM frequent"""

"""Shared Spark session and fixtures that force small test data through large-data code paths."""

import os
import sys

import pytest
from pyspark.sql import SparkSession

# Overrides for every size limit in the library, low enough that a few dozen rows exceed them.
TINY_LIMITS = {
    "plans.skew.HOT_KEY_ROWS": 4,
    "plans.skew.TILE_ROWS": 4,
    "plans.skew.MAX_HOT_KEYS": 5,
    "plans.ordering.UNSLICED_BYTES": -1,
    "plans.blocks.BLOCK_ROWS": 20,
    "plans.chains.TASK_NODES": 80,
    "plans.locality.BLOCK_LOAD": 20,
    "operators.set_table.CENSUS_SHARE": 1,
    "operators.set_table.POPULAR_ABOVE": 3,
    "operators.set_table.PART_ROWS": 10,
    "operators.set_table.MAX_BROADCAST_MEMBERS": 0,
    "operators.set_table.COPIED_UP_TO": 6,
    "operators.similarity.copies.MIN_COPIES": 2,
    "operators.similarity.pairing.BATCH_MEETINGS": 10,
    "operators.similarity.banding.LARGE_BUCKET": 4,
    "operators.similarity.nearest.FIRST_SLICES": 1,
    "operators.itemsets.chunks.CHUNK_ROWS": 40,
    "operators.itemsets.chunks.CHUNK_CANDIDATES": 7,
    "operators.itemsets.chunks.SLAB_BASKETS": 5,
    "operators.itemsets.search.SEARCH_BUDGET": 2,
    "operators.itemsets.support.COMMON_PER_CHUNK": 2,
    "operators.recommend.alternation.BLOCK_RATINGS": 100,
    "operators.recommend.alternation.PART_RATINGS": 22,
    "operators.recommend.correlation.BLOCK_PROBES": 300,
    "operators.recommend.correlation.USER_PROBES": 40,
    "operators.recommend.correlation.BATCH_PROBES": 25,
    "operators.recommend.correlation.INDEXED_RATINGS": 60,
    "operators.recommend.item_based.FEW_NEIGHBOURS": 2,
    "operators.recommend.ranking.HEAD_PLACES": 8,
    "operators.recommend.user_based.CROWD": 3,
    "operators.recommend.user_based.VOTES_PER_RATING": 0,
    "operators.recommend.user_based.LIGHT_MOVIES": 7,
    "operators.recommend.top_movies.BLOCK_SIZE": 6,
    "operators.graph.components.BLOCK_EDGES": 12,
    "operators.graph.paths.TASK_EDGES": 10,
    "operators.graph.betweenness.TASK_WORK": 20,
    "operators.graph.betweenness.ROW_ROOTS": 3,
    "operators.graph.betweenness.BATCH_WORK": 20,
    "operators.graph.betweenness.JOIN_BATCH_WORK": 12,
    "operators.graph.cuts.TASK_EDGES": 14,
    "operators.graph.louvain.TASK_EDGES": 40,
    "operators.graph.moves.TASK_ARCS": 500,
    "operators.feeds.bits.SEGMENT_BITS": 32,
    "operators.feeds.dgim.CHAIN_LENGTH": 3,
    "operators.posts.MAX_INLINE_TERMS": 2,
    "streaming.tables.SNAPSHOT_INTERVAL": 2,
}
# Disable broadcast joins. Also disable codegen, which takes longer than running these large plans.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
}


@pytest.fixture(scope="session")
def spark():
    os.environ.setdefault("PYSPARK_PYTHON", sys.executable)
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.default.parallelism", "3")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(
        os.environ["TEST_DATA_DIR"], os.environ.get("TEST_SCALE", "sf0.001")
    )


@pytest.fixture
def beyond_limits(spark, monkeypatch):
    """Disable broadcast joins and lower the size limits so data does not fit in a single task."""
    for name, value in TINY_LIMITS.items():
        monkeypatch.setattr(f"reelmine.{name}", value)
    for name, value in LARGE_DATA_SETTINGS.items():
        spark.conf.set(name, value)
    yield
    for name in LARGE_DATA_SETTINGS:
        spark.conf.unset(name)


@pytest.fixture(params=["within_limits", "beyond_limits"])
def any_size(request):
    """Run a test once with the default limits and once with `beyond_limits`."""
    if request.param == "beyond_limits":
        request.getfixturevalue("beyond_limits")

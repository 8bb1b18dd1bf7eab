"""Queries over the user co-rating, movie co-occurrence and editorial link graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmine.jobs import communities
from reelmine.jobs.output import write_report
from reelmine.operators.graph import (
    betweenness,
    components,
    cuts,
    louvain,
    partitions,
    paths,
)
from reelmine.operators.graph.biconnected import BlockCutTree
from reelmine.operators.graph.components import Graph
from reelmine.operators.ratings import average_duplicate_ratings
from reelmine.operators.similarity.overlap import cooccurrence_graph
from reelmine.plans.staging import scratch_path, stage, tidy, write_table
from reelmine.queries.common import (
    PAIRS_CTE,
    RATED_CTE,
    linked_movies,
    movie_sets,
    rename_pair_columns,
    user_sets,
)
from reelmine.sources.readers import read_table, table_path
from reelmine.sources.writers import format_communities, write_communities

SHARED_MOVIE_THRESHOLDS = (9, 12, 15, 20)
MIN_LINK_WEIGHT = 0.25
MOVIE_ROOTS = 32


def _graph_cte(vertex: str, join_key: str) -> str:
    return f"""WITH RECURSIVE {PAIRS_CTE},
linkable AS (SELECT * FROM pairs QUALIFY count(*) OVER (PARTITION BY {vertex}) >= 9),
edges AS MATERIALIZED (
    SELECT x.{vertex} AS a, y.{vertex} AS b, count(*) AS n_common
    FROM linkable x JOIN linkable y USING ({join_key}) WHERE x.{vertex} < y.{vertex}
    GROUP BY 1, 2 HAVING count(*) >= 9),
arcs AS MATERIALIZED (
    SELECT unnest([a, b]) AS vertex, unnest([b, a]) AS other, n_common FROM edges),
degrees AS (SELECT vertex, count(*) AS degree FROM arcs GROUP BY ALL)"""


def _paths_cte(roots_table: str) -> str:
    return f"""paths(root, vertex, depth, n_paths) USING KEY (root, vertex) AS (
    SELECT vertex, vertex, 0, 1::DOUBLE FROM {roots_table}
    UNION ALL
    SELECT p.root, arcs.other, p.depth + 1, sum(p.n_paths)
    FROM paths p JOIN arcs USING (vertex)
    ANTI JOIN recurring.paths seen ON seen.root = p.root AND seen.vertex = arcs.other
    GROUP BY ALL)"""


USER_GRAPH_CTE = _graph_cte("user_id", "movie_id")
COMPONENTS_CTE = f"""{USER_GRAPH_CTE}, {_paths_cte("degrees")},
components AS (SELECT vertex, min(root) AS component, count(*) AS size FROM paths GROUP BY ALL)"""
BETWEENNESS_CTE = f"""{COMPONENTS_CTE},
scores AS MATERIALIZED (
    SELECT a, b, sum(to_a.n_paths * from_b.n_paths / whole.n_paths) AS betweenness
    FROM edges JOIN paths to_a ON to_a.vertex = a JOIN paths from_b ON from_b.root = b
    JOIN paths whole ON whole.root = to_a.root AND whole.vertex = from_b.vertex
    WHERE whole.depth = to_a.depth + 1 + from_b.depth GROUP BY ALL)"""
# Two users stay connected in every cut above the maximum edge level on their minimax path.
CUTS_CTE = f"""{BETWEENNESS_CTE},
levels AS MATERIALIZED (
    SELECT unnest([a, b]) AS vertex, unnest([b, a]) AS other,
           floor(betweenness::DECIMAL(30, 6) * 1000)::BIGINT AS level FROM scores),
together(root, vertex, level) USING KEY (root, vertex) AS (
    SELECT vertex, vertex, 0::BIGINT FROM degrees
    UNION ALL
    SELECT t.root, l.other, min(greatest(t.level, l.level))
    FROM together t JOIN levels l USING (vertex)
    LEFT JOIN recurring.together known ON known.root = t.root AND known.vertex = l.other
    WHERE known.level IS NULL OR greatest(t.level, l.level) < known.level GROUP BY ALL),
cuts AS (
    SELECT cut, row_number() OVER (ORDER BY cut DESC NULLS FIRST) - 1 AS step
    FROM (SELECT DISTINCT nullif(level, 0) AS cut FROM together)),
terms AS (
    SELECT level, sum(if(n_common IS NULL, 0, 2 * m) - x.degree * y.degree) AS score,
           4 * m * m AS unit
    FROM together JOIN degrees x USING (vertex) JOIN degrees y ON y.vertex = root
    LEFT JOIN arcs ON arcs.vertex = together.vertex AND other = root,
    (SELECT count(*) AS m FROM edges) GROUP BY level, m),
profile AS (
    SELECT step, cut, sum(score) AS score, any_value(unit) AS unit
    FROM cuts JOIN terms ON cut IS NULL OR level < cut GROUP BY ALL),
best AS (SELECT cut FROM profile ORDER BY score DESC, step DESC LIMIT 1),
best_cut AS (
    SELECT vertex, min(root) AS community FROM together JOIN best ON cut IS NULL OR level < cut
    GROUP BY ALL)"""


def _user_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return cooccurrence_graph(user_sets(spark, data_dir))


def _movie_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return cooccurrence_graph(movie_sets(spark, data_dir))


def _user_graph(spark: SparkSession, data_dir: str) -> Graph:
    return Graph.of(_user_edges(spark, data_dir).select("a", "b"))


def _user_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return components.connected_components(stage(_user_edges(spark, data_dir)))


def _with_levels(graph: Graph) -> Graph:
    return cuts.with_levels(graph, betweenness.edge_betweenness(graph))


@tidy
def corating_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the edges between users who rated at least nine of the same movies."""
    edges = rename_pair_columns(_user_edges(spark, data_dir), "user")
    return write_table(edges, scratch_path(spark, "user-graph"))


CORATING_GRAPH_SQL = (
    f"{USER_GRAPH_CTE} SELECT a AS user_a, b AS user_b, n_common FROM edges"
)


@tidy
def movie_cooccurrence_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the edges between movies rated by at least nine of the same users."""
    edges = rename_pair_columns(_movie_edges(spark, data_dir), "movie")
    return write_table(edges, scratch_path(spark, "movie-graph"))


MOVIE_COOCCURRENCE_GRAPH_SQL = f"""{_graph_cte("movie_id", "user_id")}
SELECT a AS movie_a, b AS movie_b, n_common FROM edges"""


@tidy
def user_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the degree of each user with at least one edge."""
    return partitions.degrees(_user_edges(spark, data_dir)).toDF("user_id", "degree")


USER_DEGREES_SQL = f"{USER_GRAPH_CTE} SELECT vertex AS user_id, degree FROM degrees"


@tidy
def user_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected component and its size for each user with at least one edge."""
    components_with_sizes = components.with_component_sizes(
        _user_components(spark, data_dir)
    )
    return components_with_sizes.withColumnRenamed("vertex", "user_id")


USER_COMPONENTS_SQL = (
    f"{COMPONENTS_CTE} SELECT vertex AS user_id, component, size FROM components"
)


@tidy
def community_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the member list of each component of the user graph and return the lines."""
    assignments = stage(_user_components(spark, data_dir).toDF("vertex", "community"))
    write_communities(assignments, scratch_path(spark, "communities"))
    return format_communities(assignments)


COMMUNITY_REPORT_LINES_SQL = f"""{COMPONENTS_CTE}
SELECT component AS community, size, '[' || string_agg(vertex, ', ' ORDER BY vertex) || ']' AS line
FROM components GROUP BY component, size"""


@tidy
def movie_link_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the editorial link graph's components after dropping edges with weight below 0.25."""
    edges = read_table(spark, data_dir, "movie_links").selectExpr(
        "movie_a AS a", "movie_b AS b", "weight"
    )
    movie_components = components.strong_link_components(edges, MIN_LINK_WEIGHT)
    return components.with_component_sizes(movie_components).withColumnRenamed(
        "vertex", "movie_id"
    )


MOVIE_LINK_COMPONENTS_SQL = f"""
WITH RECURSIVE arcs AS (
    SELECT unnest([movie_a, movie_b]) AS vertex, unnest([movie_b, movie_a]) AS other, weight
    FROM movie_links),
reach(root, vertex) AS (
    SELECT vertex, vertex FROM arcs WHERE vertex IS NOT NULL
    UNION
    SELECT root, other FROM reach JOIN arcs USING (vertex)
    WHERE weight >= {MIN_LINK_WEIGHT} AND other IS NOT NULL)
SELECT vertex AS movie_id, min(root) AS component, count(*) AS size FROM reach GROUP BY ALL"""


_LINK_ARCS_CTE = """WITH RECURSIVE arcs AS MATERIALIZED (
    SELECT DISTINCT unnest([movie_a, movie_b]) AS vertex, unnest([movie_b, movie_a]) AS other
    FROM movie_links WHERE movie_a != movie_b)"""


@tidy
def movie_link_bridges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bridges of the editorial link graph with their exact betweenness."""
    bridges = BlockCutTree.of(Graph.of(linked_movies(spark, data_dir)).edges).bridges()
    return rename_pair_columns(
        bridges.selectExpr("*", "double(n_side_a) * n_side_b AS betweenness"), "movie"
    )


MOVIE_LINK_BRIDGES_SQL = f"""{_LINK_ARCS_CTE},
reach(near, far, vertex) AS (
    SELECT vertex, other, vertex FROM arcs
    UNION
    SELECT near, far, other FROM reach JOIN arcs USING (vertex)
    WHERE vertex != near OR other != far),
sides AS (SELECT near, far, count(*) AS n FROM reach GROUP BY ALL HAVING bool_and(vertex != far))
SELECT x.near AS movie_a, x.far AS movie_b, x.n AS n_side_a, y.n AS n_side_b,
       x.n::DOUBLE * y.n AS betweenness
FROM sides x JOIN sides y ON x.near = y.far AND x.far = y.near WHERE x.near < x.far"""


@tidy
def movie_link_cut_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the articulation points of the editorial link graph.

    Each row includes the number of other movies that removing that movie would disconnect.
    """
    links_path = table_path(data_dir, "movie_links")
    output_path = scratch_path(spark, "weak-points")
    return communities.weak_points(spark, links_path, output_path).rows


MOVIE_LINK_CUT_POINTS_SQL = f"""{_LINK_ARCS_CTE},
reach(removed, origin, vertex) AS (
    SELECT vertex, other, other FROM arcs
    UNION
    SELECT removed, origin, other FROM reach JOIN arcs USING (vertex) WHERE other != removed),
parts AS (SELECT DISTINCT removed, min(vertex), count(*) AS n FROM reach GROUP BY removed, origin)
SELECT removed AS movie_id, count(*) AS n_parts, (sum(n) - max(n))::BIGINT AS n_cut_off
FROM parts GROUP BY ALL HAVING count(*) > 1"""


@tidy
def graph_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user graph's size and connectivity metrics at each shared-movie threshold."""
    edges = stage(
        cooccurrence_graph(user_sets(spark, data_dir), min(SHARED_MOVIE_THRESHOLDS))
    )
    sweep = components.sweep_thresholds(edges, "n_common", SHARED_MOVIE_THRESHOLDS)
    return sweep.withColumnsRenamed(
        {"threshold": "min_common", "n_vertices": "n_users"}
    )


GRAPH_THRESHOLD_SWEEP_SQL = f"""{USER_GRAPH_CTE},
thresholds AS (SELECT unnest({list(SHARED_MOVIE_THRESHOLDS)}) AS min_common),
reach(min_common, root, vertex) AS (
    SELECT min_common, vertex, vertex FROM arcs JOIN thresholds ON n_common >= min_common
    UNION
    SELECT min_common, root, other FROM reach JOIN arcs USING (vertex)
    WHERE n_common >= min_common),
members AS (SELECT min_common, vertex, min(root) AS root, count(*) AS size FROM reach GROUP BY ALL)
SELECT min_common, count(vertex) AS n_users,
       (SELECT count(*) FROM edges WHERE n_common >= thresholds.min_common) AS n_edges,
       count(DISTINCT root) AS n_components, coalesce(max(size), 0) AS largest_component
FROM thresholds LEFT JOIN members USING (min_common) GROUP BY min_common"""


@tidy
def shortest_path_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's distance, shortest path count and parents.

    Paths start from the highest-degree user in each component.
    """
    graph = _user_graph(spark, data_dir)
    return paths.shortest_paths(graph, paths.highest_degree_roots(graph)).selectExpr(
        "vertex AS user_id", "root", "depth", "n_paths", "parents"
    )


SHORTEST_PATH_COUNTS_SQL = f"""{COMPONENTS_CTE},
roots AS (
    SELECT first(vertex ORDER BY degree DESC, vertex) AS root
    FROM components JOIN degrees USING (vertex) GROUP BY component),
tree AS (SELECT * FROM paths JOIN roots USING (root))
SELECT x.vertex AS user_id, x.root, x.depth, x.n_paths,
       coalesce(list(other ORDER BY other) FILTER (y.depth = x.depth - 1), []) AS parents
FROM tree x JOIN arcs USING (vertex) JOIN tree y ON y.vertex = other GROUP BY 1, 2, 3, 4"""


@tidy
def edge_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact edge betweenness for the user graph and also write it as text."""
    output_path = scratch_path(spark, "betweenness")
    return communities.betweenness(
        spark, table_path(data_dir, "ratings"), output_path
    ).rows


EDGE_BETWEENNESS_SQL = (
    f"{BETWEENNESS_CTE} SELECT a AS user_a, b AS user_b, betweenness FROM scores"
)


@tidy
def sampled_edge_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate `edge_betweenness` from at most 100 roots per component."""
    estimates = betweenness.sampled_betweenness(_user_graph(spark, data_dir))
    return estimates.toDF("user_a", "user_b", "estimate")


@tidy
def rooted_movie_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate edge betweenness for the movie co-occurrence graph from 32 roots."""
    graph = Graph.of(_movie_edges(spark, data_dir).select("a", "b"))
    return rename_pair_columns(
        betweenness.rooted_betweenness(graph, MOVIE_ROOTS), "movie"
    )


@tidy
def betweenness_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect user communities using the betweenness cut with the highest modularity.

    The communities are also written as text with a report.
    """
    output_path = scratch_path(spark, "communities")
    return communities.cut_communities(
        spark, table_path(data_dir, "ratings"), output_path
    ).rows


BETWEENNESS_COMMUNITIES_SQL = (
    f"{CUTS_CTE} SELECT vertex AS user_id, community FROM best_cut"
)


@tidy
def betweenness_cut_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return community count and modularity as edges are removed by descending betweenness."""
    return cuts.cut_profile(_with_levels(_user_graph(spark, data_dir)))


BETWEENNESS_CUT_PROFILE_SQL = f"""{CUTS_CTE},
absorbed AS (
    SELECT vertex, min(level) FILTER (root < vertex) AS at_level FROM together GROUP BY ALL)
SELECT step, cut AS level,
       (SELECT count(*) FROM absorbed WHERE at_level IS NULL OR at_level >= cut) AS n_communities,
       round(score / unit, 12) AS modularity
FROM profile"""


@tidy
def community_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the edges within and between the `betweenness_communities`."""
    graph = _user_graph(spark, data_dir)
    community_edges = partitions.community_edges(
        graph.edges, stage(cuts.best_cut(_with_levels(graph)))
    )
    return community_edges.toDF("community_a", "community_b", "n_edges")


COMMUNITY_GRAPH_SQL = f"""{CUTS_CTE}
SELECT least(x.community, y.community) AS community_a,
       greatest(x.community, y.community) AS community_b, count(*) AS n_edges
FROM edges JOIN best_cut x ON x.vertex = a JOIN best_cut y ON y.vertex = b GROUP BY ALL"""


@tidy
def community_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five movies rated by the most members in each of the `betweenness_communities`."""
    assignments = stage(cuts.best_cut(_with_levels(_user_graph(spark, data_dir))))
    ratings = average_duplicate_ratings(read_table(spark, data_dir, "ratings"))
    return partitions.most_rated_movies(assignments, ratings)


COMMUNITY_TOP_MOVIES_SQL = f"""{CUTS_CTE}, {RATED_CTE}
SELECT community,
       row_number() OVER (PARTITION BY community ORDER BY count(*) DESC, movie_id)::INT AS rank,
       movie_id, count(*) AS n_members, avg(rating) AS rating_avg
FROM best_cut JOIN rated ON user_id = vertex GROUP BY community, movie_id QUALIFY rank <= 5"""


@tidy
def tag_group_modularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the user graph's modularity when users are grouped by their most frequent tag."""
    edges = stage(_user_edges(spark, data_dir))
    assignments = partitions.partition_by_top_tag(
        edges, read_table(spark, data_dir, "movie_tags")
    )
    return partitions.modularity(edges, assignments).selectExpr(
        "n_communities",
        "bigint(total_weight) AS n_edges",
        "bigint(inner_weight) AS inner_edges",
        "modularity",
    )


TAG_GROUP_MODULARITY_SQL = f"""{USER_GRAPH_CTE},
favourites AS (
    SELECT user_id AS vertex, first(tag ORDER BY n DESC, tag) AS tag
    FROM (SELECT user_id, tag, count(*) AS n FROM movie_tags WHERE tag <> '' GROUP BY ALL)
    GROUP BY user_id),
labels AS (
    SELECT vertex, coalesce('tag ' || tag, 'user ' || vertex) AS community
    FROM degrees LEFT JOIN favourites USING (vertex)),
totals AS (
    SELECT count(*) AS degree, count(*) FILTER (x.community = y.community) AS inner_degree
    FROM arcs JOIN labels x USING (vertex) JOIN labels y ON y.vertex = other GROUP BY x.community)
SELECT count(*) AS n_communities, coalesce(sum(degree) // 2, 0)::BIGINT AS n_edges,
       coalesce(sum(inner_degree) // 2, 0)::BIGINT AS inner_edges,
       sum(inner_degree) / sum(degree) - sum(degree * degree) / sum(degree) ** 2 AS modularity
FROM totals"""


@tidy
def louvain_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect user communities with the Louvain method and write them as text with a report."""
    output_path = scratch_path(spark, "communities")
    return communities.louvain_communities(
        spark, table_path(data_dir, "ratings"), output_path
    ).rows


@tidy
def louvain_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's community at each Louvain level, with the level's size and modularity."""
    return louvain.hierarchy(_user_graph(spark, data_dir)).withColumnRenamed(
        "vertex", "user_id"
    )


@tidy
def louvain_movie_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Louvain movie communities, weighting edges by shared users, and report modularity."""
    graph = Graph.of(_movie_edges(spark, data_dir))
    output_path = scratch_path(spark, "communities")
    assignments = write_table(
        louvain.louvain(graph, "n_common"), f"{output_path}/table"
    )
    write_report(
        partitions.modularity(graph.edges, assignments, "n_common"), output_path
    )
    return assignments.withColumnRenamed("vertex", "movie_id")


@tidy
def community_method_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare community count and modularity for connected components, best cut and Louvain."""
    graph = _user_graph(spark, data_dir)
    assignments_by_method = (
        graph.vertices.join(
            cuts.best_cut(_with_levels(graph)).toDF("vertex", "cut"), "vertex"
        )
        .join(louvain.louvain(graph).toDF("vertex", "louvain"), "vertex")
        .selectExpr("vertex", "array(component, cut, louvain) AS communities")
    )
    return partitions.modularities(
        graph.edges, stage(assignments_by_method)
    ).selectExpr(
        *(
            f"max({metric}) FILTER (WHERE index = {index}) AS {prefix}_{method}"
            for index, method in enumerate(("components", "cut", "louvain"))
            for prefix, metric in (("n", "n_communities"), ("q", "modularity"))
        )
    )

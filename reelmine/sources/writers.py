"""Writers for sorted CSV and text output.

Output is sorted in parallel and written as numbered part files; reading them in file name order
preserves the sort order. Nothing is overwritten: writing to an existing path raises an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from reelmine.functions.text import format_itemset
from reelmine.plans.ordering import running_totals
from reelmine.plans.staging import stage_with_metrics

# Report lines with more entries than this are built and written in parts by multiple tasks.
PART_ENTRIES = 1_000_000

_MARK_SUCCESS = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def write_sorted_csv(
    df: DataFrame,
    path: str,
    *sort_cols: Column | str,
    header: bool = True,
    single_file: bool = False,
) -> None:
    """Write sorted CSV, preserving commas, quotes, backslashes and surrounding whitespace.

    Use ``single_file`` only for small results, since one task writes all rows.
    """
    sorted_df = (
        df.repartition(1).sortWithinPartitions(*sort_cols)
        if single_file
        else df.orderBy(*sort_cols)
    )
    sorted_df.write.csv(
        path,
        header=header,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def format_scored_pairs(pairs: DataFrame, parentheses: bool = False) -> DataFrame:
    """Return ``a, b, line``, formatting two IDs and a score as ``1, 2, 0.5`` or ``(1, 2, 0.5)``."""
    line_expr = "concat_ws(', ', string(a), string(b), string(score))"
    if parentheses:
        line_expr = f"concat('(', {line_expr}, ')')"
    return pairs.toDF("a", "b", "score").selectExpr("a", "b", f"{line_expr} AS line")


def write_scored_pairs(pairs: DataFrame, path: str, parentheses: bool = False) -> None:
    """Write `format_scored_pairs` lines, sorted by both IDs."""
    format_scored_pairs(pairs, parentheses).orderBy("a", "b").select("line").write.text(
        path
    )


def _chunk_entries(entries: DataFrame) -> DataFrame:
    """Split each key's entries into bounded parts, returning ``key, part, is_last, n, listed``."""
    chunked_df = running_totals(entries, "key", "place", number="1").selectExpr(
        "*",
        f"(number - 1) DIV {PART_ENTRIES} AS part",
        f"(number_total - 1) DIV {PART_ENTRIES} AS last_part",
    )
    return chunked_df.groupBy("key", "part", F.expr("part = last_part AS is_last")).agg(
        F.expr("count(*) AS n"),
        F.expr(
            "array_join(sort_array(collect_list(struct(place, text))).text, ', ') AS listed"
        ),
    )


def _concat_list_parts(parts: DataFrame) -> DataFrame:
    """Concatenate each key's presorted parts into one string, returning ``key, n, listed``."""
    return parts.groupBy("key").agg(
        F.expr("sum(n) AS n"),
        F.expr(
            "array_join(sort_array(collect_list(struct(part, listed))).listed, ', ') AS listed"
        ),
    )


def _write_lists(parts: DataFrame, path: str, opening: str, closing: str) -> None:
    """Write each key's list as one line, which may span multiple part files.

    Spark ends every record in a write with the same separator. Non-final parts of a list are
    therefore written first, to separate odd-numbered files, with a space as the separator.
    """
    parts, metrics = stage_with_metrics(
        parts, n_open="count_if(NOT is_last)", n_entries="sum(n)"
    )
    text_col = F.concat(
        F.when(F.col("part") == 0, opening).otherwise(""),
        "listed",
        F.when(F.col("is_last"), closing).otherwise(","),
    )
    if not metrics["n_open"]:
        parts.orderBy("key", "part").select(text_col).write.text(path)
        return

    keyed_df = parts.withColumn("place", F.struct("key", "part"))
    numbered_df = running_totals(keyed_df, None, "place", so_far="n").selectExpr(
        "*", f"int(2 * ((so_far - n) DIV {PART_ENTRIES})) AS file"
    )
    n_files = 2 * (metrics["n_entries"] // PART_ENTRIES + 1)

    def build_writer(is_last: bool) -> DataFrameWriter:
        filtered_df = numbered_df.filter(F.col("is_last") == is_last)
        partitioned_df = filtered_df.repartitionById(
            n_files, F.col("file") + int(not is_last)
        )
        return partitioned_df.sortWithinPartitions("place").select(text_col).write

    build_writer(is_last=False).option(_MARK_SUCCESS, False).text(path, lineSep=" ")
    build_writer(is_last=True).mode("append").text(path)


def _build_itemset_parts(itemsets: DataFrame) -> DataFrame:
    entries = itemsets.select(F.size("items"), "items", format_itemset("items"))
    return _chunk_entries(entries.toDF("key", "place", "text"))


def _build_community_parts(communities: DataFrame) -> DataFrame:
    entries = communities.selectExpr(
        "community AS key", "vertex AS place", "string(vertex) AS text"
    )
    return _chunk_entries(entries)


def format_itemsets(itemsets: DataFrame) -> DataFrame:
    """Return ``size, n_sets, line``, with lines formatted as ``(1, 2), (1, 3)`` in numeric order.

    Each line must fit in a single string value. `write_itemsets` has no such limit.
    """
    return _concat_list_parts(_build_itemset_parts(itemsets)).toDF(
        "size", "n_sets", "line"
    )


def write_itemsets(itemsets: DataFrame, path: str) -> None:
    """Write one line per itemset size in ascending order, each followed by a blank line."""
    _write_lists(_build_itemset_parts(itemsets), path, opening="", closing="\n")


def format_communities(communities: DataFrame) -> DataFrame:
    """Return ``community, size, line``, with lines formatted as ``[1, 2, 3]`` in numeric order.

    Each line must fit in a single string value. `write_communities` has no such limit.
    """
    return _concat_list_parts(_build_community_parts(communities)).selectExpr(
        "key AS community", "n AS size", "concat('[', listed, ']') AS line"
    )


def write_communities(communities: DataFrame, path: str) -> None:
    """Write one bracketed member list per community, ordered by smallest member."""
    _write_lists(_build_community_parts(communities), path, opening="[", closing="]")

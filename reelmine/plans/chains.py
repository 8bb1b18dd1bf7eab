"""List ranking for linked lists of any length, by random contraction (Miller and Reif, 1985)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from reelmine.plans.blocks import map_blocks
from reelmine.plans.staging import stage, stage_with_count

# Lists are contracted until at most this many nodes remain in total, then ranked in a single task.
TASK_NODES = 4_000_000


def rank_list_nodes(links: DataFrame) -> DataFrame:
    """Return ``node, steps`` for ``node, next`` rows. A list's tail (null ``next``) has 1 step."""
    return _rank_by_contraction(links.selectExpr("node", "next", "1L AS steps"), 0)


def _rank_by_contraction(links: DataFrame, depth: int) -> DataFrame:
    """Rank by splicing out a quarter of the nodes per pass, none adjacent, for linear total work."""
    links, n_nodes = stage_with_count(links)
    if n_nodes <= TASK_NODES:
        return map_blocks(
            links.selectExpr("*", "0 AS block"),
            _rank_by_pointer_jumping,
            "node BIGINT, steps BIGINT",
        )
    is_removed = f"xxhash64({depth}, node) < 0 AND (next IS NULL OR xxhash64({depth}, next) >= 0)"
    removed = links.filter(is_removed)
    steps_sql = "steps + coalesce(more, 0) AS steps"
    contracted = (
        links.filter(f"NOT ({is_removed})")
        .join(removed.toDF("next", "beyond", "more"), "next", "left")
        .selectExpr("node", "if(more IS NULL, next, beyond) AS next", steps_sql)
    )
    ranked = stage(_rank_by_contraction(contracted, depth + 1))
    reinserted = removed.join(ranked.toDF("next", "more"), "next", "left")
    return ranked.union(reinserted.selectExpr("node", steps_sql))


def _rank_by_pointer_jumping(links: pa.Table) -> list[pa.Table]:
    sentinel = len(links)
    successors = np.append(
        pc.index_in(links["next"], links["node"]).fill_null(sentinel).to_numpy(),
        sentinel,
    )
    steps = np.append(links["steps"].to_numpy(), 0)
    while (successors != sentinel).any():
        steps = steps + steps[successors]
        successors = successors[successors]
    return [pa.table({"node": links["node"], "steps": steps[:-1]})]

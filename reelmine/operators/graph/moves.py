"""The local-moving phase of one Louvain level: sweeps of parallel moves until convergence.

Each vertex scores its options by modularity gain (``pull``). A vertex is *improvable* (``willing``)
if another community, or a new singleton, scores higher than its own, and *active* if that is at
least nearly true. Moves that each increase modularity can decrease it when applied together, so an
improvable vertex moves only if its random draw (``lot``) is below a threshold, which falls as its
move count grows.

A round starts from a frontier: the vertices with a neighbour that moved in the previous round. Each
sweep drops the inactive vertices, and the round ends when none of the rest is improvable. Community
volumes are updated incrementally from the degrees of moved vertices. A volume change can also make
a vertex far from any move improvable, so a level ends only when a full sweep finds no such vertex.

`move_in_task` and `move_with_joins` make identical moves: weights are integers, random draws depend
only on the seed and vertex ids, and ties go to the community with the lowest
``generation, founder`` key.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.operators.sets import symmetrise_pairs
from reelmine.plans.blocks import block_count, map_blocks, run_starts
from reelmine.plans.skew import (
    broadcasts_within,
    fits_broadcast,
    find_hot_keys,
    lookup_join,
    repeated_joins,
    salted_join,
)
from reelmine.plans.staging import IterationCheckpoints, stage, stage_with_metrics

# Once a component's active vertices have at most this many arcs, a task finishes their round.
TASK_ARCS = 400_000
# Broadcast size limit, kept low because a level has dozens of sweeps with several joins each.
SWEEP_BROADCAST_BYTES = 512 << 10

# A vertex stays active if an alternative scores above this fraction of its own community's score.
_WAVERING = 0.5
# Modulus and multiplier of the per-vertex Lehmer random number generator.
_LOTS, _MULTIPLIER = 2**31 - 1, 48271
_FIRST_SHARE = _LOTS * 7 // 8
# After n times this many moves, a vertex's move probability is 1 / (n + 1) of its initial value.
_PATIENCE = 3

_COMMUNITY = "STRUCT<generation: BIGINT, founder: BIGINT>"
_CHANGES = (
    f"vertex BIGINT, community {_COMMUNITY}, volume BIGINT, lot BIGINT, n_moves BIGINT"
)
_Join = Callable[[DataFrame], DataFrame]


def initial_random_state_sql(vertex: str, seed: int) -> str:
    """Return SQL for a vertex's random state at the start of a level."""
    return f"1 + pmod(xxhash64({seed}L, {vertex}), {_LOTS - 1})"


def _argmax_per_group(
    scores: np.ndarray, tiebreaker: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Return the index of each contiguous group's top score; the lowest ``tiebreaker`` wins ties."""
    sizes = np.diff(starts, append=len(scores))
    is_best = scores == np.maximum.reduceat(scores, starts).repeat(sizes)
    ranks = np.where(is_best, tiebreaker, np.iinfo(np.int64).max)
    return np.flatnonzero(ranks == np.minimum.reduceat(ranks, starts).repeat(sizes))


@dataclass
class _CommunityState:
    """Task-local state: four per-vertex arrays, in vertex id order, and two per-community arrays.

    ``lot`` is a vertex's random state. ``seniority`` is a community's tie-breaking key: its
    generation times the number of vertices, plus the index of the vertex that created it.
    """

    degree: np.ndarray
    community: np.ndarray
    lot: np.ndarray
    n_moves: np.ndarray
    volume: np.ndarray
    seniority: np.ndarray

    def play_round(
        self, src: np.ndarray, dst: np.ndarray, weights: np.ndarray, total_degree: int
    ) -> None:
        """Run one round over the ``src`` vertices. Each must have a zero-weight self-loop."""
        arcs = np.argsort(src)
        while len(arcs):
            src = src[arcs]
            dst = dst[arcs]
            weights = weights[arcs]
            arcs = np.flatnonzero(self._sweep(src, dst, weights, total_degree))

    def _sweep(
        self, src: np.ndarray, dst: np.ndarray, weights: np.ndarray, total_degree: int
    ) -> np.ndarray:
        """Run one sweep over arcs sorted by ``src`` and return a mask of those still active."""
        n = len(self.volume)
        pair_keys = src * n + self.community[dst]
        order = np.argsort(pair_keys)
        pair_starts = run_starts(pair_keys[order])
        pair_src = src[pair_starts]
        pair_weight = np.add.reduceat(weights[order], pair_starts).astype(float)
        candidate = pair_keys[order[pair_starts]] - pair_src * n
        is_own = candidate == self.community[pair_src]
        tiebreaker = self.seniority[candidate]
        other_volume = self.volume[candidate] - is_own * self.degree[pair_src]
        scores = (
            pair_weight * total_degree
            - self.degree[pair_src].astype(float) * other_volume
        )
        own = np.flatnonzero(is_own)
        vertex_starts = run_starts(pair_src)
        best_alt = _argmax_per_group(
            np.where(is_own, -np.inf, scores), tiebreaker, vertex_starts
        )
        to_singleton = is_own[best_alt] | (scores[best_alt] < 0)
        target_score = np.where(to_singleton, 0, scores[best_alt])
        vertex = pair_src[own]
        improvable = target_score > scores[own]

        is_older = tiebreaker[best_alt] < tiebreaker[own]
        backoff = (other_volume[own] == 0) & (
            other_volume[best_alt] + is_older <= self.degree[vertex]
        )
        threshold = _FIRST_SHARE // (
            (1 + backoff) * (1 + self.n_moves[vertex] // _PATIENCE)
        )
        accepted = improvable & (self.lot[vertex] < threshold)
        self.lot[vertex[improvable]] = (
            self.lot[vertex[improvable]] * _MULTIPLIER % _LOTS
        )
        self._move(
            vertex[accepted], candidate[best_alt[accepted]], to_singleton[accepted]
        )
        is_active = (target_score > _WAVERING * scores[own]) & improvable.any()
        return np.repeat(
            is_active, np.diff(pair_starts[vertex_starts], append=len(src))
        )

    def _move(
        self, vertices: np.ndarray, targets: np.ndarray, to_singleton: np.ndarray
    ) -> None:
        self.n_moves[vertices] += 1
        if len(singletons := vertices[to_singleton]):
            targets[to_singleton] = len(self.volume) + np.arange(len(singletons))
            self.volume = np.append(self.volume, np.zeros_like(singletons))
            new_tiebreakers = self.n_moves[singletons] * len(self.degree) + singletons
            self.seniority = np.append(self.seniority, new_tiebreakers)
        np.subtract.at(self.volume, self.community[vertices], self.degree[vertices])
        np.add.at(self.volume, targets, self.degree[vertices])
        self.community[vertices] = targets


def move_in_task(
    a: np.ndarray,
    b: np.ndarray,
    weights: np.ndarray,
    rng_states: np.ndarray,
    total_degree: int,
) -> np.ndarray:
    """Run the local-moving phase in memory for many small components at once.

    Vertices must be indexed from 0 in id order. Returns each vertex's community, identified by its
    smallest member.
    """
    n = len(rng_states)
    vertices = np.arange(len(rng_states))
    degree = (np.bincount(a, weights, n) + np.bincount(b, weights, n)).astype(np.int64)
    src = np.concatenate([a, b, vertices])
    dst = np.concatenate([b, a, vertices])
    weights = np.concatenate([weights, weights, np.zeros(n)]) * (src != dst)
    state = _CommunityState(
        *map(np.copy, (degree, vertices, rng_states, 0 * rng_states, degree, vertices))
    )
    in_frontier = np.ones(n, bool)
    while True:
        prev_n_moves = state.n_moves.copy()
        arcs = in_frontier[src]
        state.play_round(src[arcs], dst[arcs], weights[arcs], total_degree)
        has_moved = state.n_moves > prev_n_moves
        if in_frontier.all() and not has_moved.any():
            _, min_members, inverse = np.unique(state.community, True, True)
            return min_members[inverse]
        in_frontier = np.full(n, not has_moved.any())
        in_frontier[dst[has_moved[src]]] = True


def move_with_joins(edges: DataFrame, total_degree: int, seed: int) -> DataFrame:
    """Run the local-moving phase with distributed joins, for components of any size.

    Takes ``component, a, b, weight`` rows and returns ``vertex, community``.
    """
    arcs = symmetrise_pairs(edges).toDF("vertex", "neighbour", "component", "weight")
    labels = stage(
        arcs.groupBy("vertex", "component")
        .agg(F.expr("sum(weight) AS degree"), F.expr("count(*) + 1 AS n_arcs"))
        .selectExpr(
            "*",
            "struct(0L AS generation, vertex AS founder) AS community",
            "degree AS volume",
            f"{initial_random_state_sql('vertex', seed)} AS lot",
            "0L AS n_moves",
            "false AS has_moved",
        )
    )
    # A zero-weight self-loop ensures that a vertex's own community is always a candidate.
    arcs = arcs.filter("vertex != neighbour").drop("component")
    arcs = arcs.union(labels.selectExpr("vertex", "vertex", "0L"))
    with (
        repeated_joins(arcs, "vertex") as join_arcs,
        broadcasts_within(edges.sparkSession, SWEEP_BROADCAST_BYTES),
    ):
        level, is_full = _DistributedLevel(join_arcs, labels, total_degree), True
        while (any_moved := level.play_round(is_full)) or not is_full:
            is_full = not any_moved
    min_members = level.labels.groupBy("community").agg(F.expr("min(vertex) AS name"))
    return lookup_join(level.labels, community=min_members).selectExpr(
        "vertex", "name AS community"
    )


class _DistributedLevel:
    """Runs the rounds of `move_with_joins`. ``labels`` holds one row of state per vertex."""

    def __init__(self, join_arcs: _Join, labels: DataFrame, total_degree: int):
        self.labels = labels
        self._join_arcs = join_arcs
        self._total_degree = total_degree
        self._sweeps = IterationCheckpoints(labels.sparkSession)
        self._updates = IterationCheckpoints(labels.sparkSession)

    def play_round(self, is_full: bool) -> bool:
        """Run a round over all vertices or the frontier. Return whether any was improvable."""
        active = self.labels
        if not is_full:
            frontier = self._join_arcs(self.labels.filter("has_moved").select("vertex"))
            active = active.join(
                frontier.selectExpr("neighbour AS vertex").distinct(), "vertex"
            )
        self.labels, any_improvable = (
            self.labels.withColumn("has_moved", F.lit(False)),
            False,
        )
        while True:
            with self._sweeps.next():
                active, metrics = stage_with_metrics(
                    self._wavering(active),
                    n_willing="count_if(willing)",
                    n_arcs="sum(n_arcs)",
                )
            if not metrics["n_willing"]:
                return any_improvable
            any_improvable = True
            with self._updates.next():
                if _fits_in_tasks(active, metrics["n_arcs"]):
                    self._apply(
                        stage(self._end_round_in_tasks(active, metrics["n_arcs"]))
                    )
                    return True
                self._apply(_apply_random_moves(active))

    def _ties(self, vertices: DataFrame) -> DataFrame:
        """Return ``chooser, own_degree, weight`` per outgoing arc, with its destination's state."""
        arcs = self._join_arcs(vertices.select("vertex", "degree")).selectExpr(
            "vertex AS chooser", "degree AS own_degree", "weight", "neighbour AS vertex"
        )
        if fits_broadcast(self.labels):
            return arcs.join(F.broadcast(self.labels), "vertex")
        hot_keys = find_hot_keys(
            self.labels.selectExpr("vertex", "n_arcs AS _load"), "vertex"
        )
        return salted_join(arcs, self.labels, "vertex", hot_keys)

    def _wavering(self, vertices: DataFrame) -> DataFrame:
        """Return the state of the active vertices, adding ``willing``, ``target`` and ``waits``."""
        candidate_sql = (
            "struct(is_own, -pull AS resistance, community, volume, pull, others)"
        )
        candidates = (
            self._ties(vertices)
            .groupBy("chooser", "own_degree", "community", "volume")
            .agg(
                F.expr("bool_or(vertex = chooser) AS is_own"),
                F.expr("sum(weight) AS tie"),
            )
            .selectExpr("*", "volume - if(is_own, own_degree, 0) AS others")
            .selectExpr(
                "*",
                f"tie * {self._total_degree}D - double(own_degree) * others AS pull",
            )
            .groupBy(F.expr("chooser AS vertex"))
            .agg(
                F.expr(f"min({candidate_sql}) AS rival"),
                F.expr(f"max({candidate_sql}) AS own"),
            )
            .selectExpr("*", "rival.is_own OR rival.pull < 0 AS leaves")
            .selectExpr("*", "if(leaves, 0, rival.pull) AS lure")
            .filter(f"lure > {_WAVERING}D * own.pull")
        )
        singleton_sql = "struct(struct(n_moves + 1 AS generation, vertex AS founder) community, 0L volume)"
        is_older = "int(rival.community < own.community)"
        return self.labels.join(candidates, "vertex").selectExpr(
            *self.labels.columns,
            "lure > own.pull AS willing",
            f"if(leaves, {singleton_sql}, struct(rival.community, rival.volume)) AS target",
            # Two singletons that target each other would just swap, so the one with the higher
            # degree backs off by moving with a lower probability.
            f"own.others = 0 AND rival.others + {is_older} <= degree AS waits",
        )

    def _end_round_in_tasks(self, active: DataFrame, n_arcs: int) -> DataFrame:
        n_blocks = block_count(active.sparkSession, n_arcs, TASK_ARCS)
        arcs = self._ties(active).selectExpr(
            "*", f"pmod(hash(component), {n_blocks}) AS block"
        )
        return map_blocks(arcs, partial(_finish_round, self._total_degree), _CHANGES)

    def _apply(self, changes: DataFrame) -> None:
        """Apply `_CHANGES` rows, whose ``volume`` is the community's volume before any of them."""
        joined = self.labels.join(
            changes.selectExpr("vertex", "struct(*) AS new"), "vertex", "left"
        )
        volume_deltas = (
            joined.filter("new.community != community")
            .selectExpr("stack(2, community, -degree, new.community, degree)")
            .toDF("community", "change")
            .groupBy("community")
            .agg(F.expr("sum(change) AS change"))
        )
        updated = joined.selectExpr(
            *("vertex", "component", "degree", "n_arcs"),
            *(
                f"coalesce(new.{name}, {name}) AS {name}"
                for name in changes.columns[1:]
            ),
            "has_moved OR coalesce(new.n_moves > n_moves, false) AS has_moved",
        )
        if fits_broadcast(changes):
            updated = updated.join(F.broadcast(volume_deltas), "community", "left")
        else:
            updated = lookup_join(
                stage(updated), "left", community=stage(volume_deltas)
            )
        new_labels = updated.withColumn(
            "volume", F.expr("volume + coalesce(change, 0)")
        )
        self.labels = stage(new_labels.select(self.labels.columns))


def _fits_in_tasks(active: DataFrame, n_arcs: int) -> bool:
    arc_counts = active.groupBy("component").agg(F.expr("sum(n_arcs) AS n_arcs"))
    return n_arcs <= TASK_ARCS or arc_counts.filter(f"n_arcs > {TASK_ARCS}").isEmpty()


def _apply_random_moves(active: DataFrame) -> DataFrame:
    threshold_sql = (
        f"{_FIRST_SHARE} DIV ((1 + int(waits)) * (1 + n_moves DIV {_PATIENCE}))"
    )
    decisions = active.filter("willing").selectExpr(
        "*", f"lot < {threshold_sql} AS moves"
    )
    return decisions.selectExpr(
        "vertex",
        *(
            f"if(moves, target.{name}, {name}) AS {name}"
            for name in ("community", "volume")
        ),
        f"lot * {_MULTIPLIER} % {_LOTS} AS lot",
        "n_moves + int(moves) AS n_moves",
    )


def _finish_round(total_degree: int, ties: pa.Table) -> list[pa.Table]:
    """Run the remaining sweeps and return their `_CHANGES`. Only ``chooser`` vertices can move."""
    generation, founder = (
        pc.struct_field(ties["community"], n).to_numpy() for n in range(2)
    )
    raw_ids = np.stack([ties["chooser"].to_numpy(), ties["vertex"].to_numpy(), founder])
    ids, (src, dst, founder) = np.unique(raw_ids, return_inverse=True)
    tiebreaker, first_rows, community = np.unique(
        generation * len(ids) + founder, True, True
    )
    vertex_state = np.zeros((4, len(ids)), np.int64)
    vertex_state[:, dst] = ties["degree"], community, ties["lot"], ties["n_moves"]
    volume = ties["volume"].to_numpy()[first_rows]
    state = _CommunityState(*vertex_state, volume.copy(), tiebreaker)
    state.play_round(src, dst, ties["weight"].to_numpy(), total_degree)

    active = src[src == dst]
    assignments = state.community[active]
    generation, founder = np.divmod(state.seniority[assignments], len(ids))
    community_keys = pa.table({"generation": generation, "founder": ids[founder]})
    columns = {
        "vertex": ids[active],
        "community": community_keys.to_struct_array(),
        "volume": np.append(volume, 0).take(assignments, mode="clip"),
        "lot": state.lot[active],
        "n_moves": state.n_moves[active],
    }
    return [pa.table(columns)]

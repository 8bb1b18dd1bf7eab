"""Apply association rules to baskets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.operators.itemsets import chunks
from reelmine.operators.itemsets.support import basket_rows
from reelmine.operators.itemsets.trie import PrefixTrie, BasketBitmaps
from reelmine.operators.set_table import SetTable
from reelmine.plans.blocks import run_starts


def apply_rules(items: SetTable, rules: DataFrame) -> DataFrame:
    """Return the best matching rule for each basket and consequent.

    ``rules`` must be staged and have columns ``antecedent, consequent, confidence``. The output
    columns are ``basket, consequent, confidence, antecedent``.

    A rule matches a basket that contains its entire antecedent but not its consequent. Rules are
    ranked by highest confidence, then shortest antecedent, then antecedent sort order. Each task
    emits only its top-ranked matches, so the rest are never shuffled.
    """
    rule_items = rules.selectExpr(
        "explode(array_append(antecedent, consequent)) AS set_id"
    )
    baskets = basket_rows(items.only(rule_items.distinct()))
    candidates = rules.selectExpr("consequent", "confidence", "antecedent AS items")
    n_rules = rules.count()
    dtypes = dict(baskets.dtypes)
    schema = "basket {basket}, consequent {item}, confidence DOUBLE, antecedent ARRAY<{item}>"
    matches = chunks.scan_chunks(
        baskets,
        items.n_members,
        candidates,
        n_rules,
        _apply,
        schema.format(**dtypes),
        with_ids=True,
    )
    if n_rules <= chunks.CHUNK_CANDIDATES:
        return matches
    sort_key = "struct(-confidence, size(antecedent), antecedent)"
    best = F.expr(f"min_by(struct(confidence, antecedent), {sort_key}) AS best")
    return (
        matches.groupBy("basket", "consequent")
        .agg(best)
        .select("basket", "consequent", "best.*")
    )


def _rule_sort_key(rule: dict) -> tuple:
    return rule["consequent"], -rule["confidence"], len(rule["items"]), rule["items"]


def _apply(
    rules: pa.RecordBatch, slabs: Iterator[BasketBitmaps]
) -> Iterator[pa.RecordBatch]:
    rules = pa.RecordBatch.from_pylist(
        sorted(rules.to_pylist(), key=_rule_sort_key), rules.schema
    )
    trie = PrefixTrie(rules["items"])
    consequents = rules["consequent"].dictionary_encode()
    starts = run_starts(consequents.indices.to_numpy())
    rules = rules.rename_columns(["consequent", "confidence", "antecedent"])
    for slab in slabs:
        matches = np.zeros((len(rules), slab.bitmaps.shape[1]), np.uint64)
        for indices, bitmaps in trie.holders(slab):
            matches[indices] = bitmaps
        for group, row in zip(
            np.split(matches, starts[1:]), slab.rows_of(consequents.dictionary)
        ):
            group[1:] &= ~np.bitwise_or.accumulate(group[:-1])
            if row >= 0:
                group &= ~slab.bitmaps[row]
        rule_idx, words = np.nonzero(matches)
        bits = np.flatnonzero(
            np.unpackbits(matches[rule_idx, words].view("u1"), bitorder="little")
        )
        baskets = slab.basket_ids.take(words[bits >> 6] << 6 | bits & 63)
        yield rules.take(rule_idx[bits >> 6]).add_column(0, "basket", baskets)

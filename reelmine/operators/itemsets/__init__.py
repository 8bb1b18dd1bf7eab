"""Frequent itemset mining over baskets.

Baskets are stored in vertical format: ``items`` is a `reelmine.operators.set_table.SetTable`
that maps each item to the set of baskets containing it. Support is an absolute basket count.
Itemsets are returned with columns ``items`` (sorted ascending) and ``support``.
"""

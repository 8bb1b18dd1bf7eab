"""Overlap and Jaccard similarity between sets, computed exactly or approximated with MinHash.

The operators work on a `reelmine.operators.set_table.SetTable`.
"""

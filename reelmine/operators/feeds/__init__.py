"""Sliding-window counts of ones over bit feeds.

``lines`` has columns ``feed_id, line_no, raw_line``. A *run* is one line's tokens encoded as a
string of ``0`` and ``1``. Bits are shuffled as runs, with one row per line rather than per bit. A
table with one bit per row is also valid ``lines`` input, with the position as ``line_no``.
"""

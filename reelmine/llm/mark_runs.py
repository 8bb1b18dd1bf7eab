"""Linear-time token counts for every prefix of a long run of combining marks.

Normalisation sorts the run by combining class, so each new mark is inserted mid-text, after the
other marks of its class. Only the first few marks of a class can compose with the base character,
so only those are normalised, as a *skeleton*. The remaining marks of each class are counted once
per incoming encoder state, and the cached count is then updated incrementally.
"""

from __future__ import annotations

import functools
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from unicodedata import combining

from reelmine.llm.merges import Merges, TailState
from reelmine.llm.tokenizer_files import byte_alphabet

# A base character composes with at most three marks, so one of these always remains and blocks
# later marks of its class from composing.
_SKELETON_MARKS = 4


def count_mark_run_tokens(
    base_char: str,
    marks: Iterable[str],
    normalize: Callable[[str], str],
    count_prefix: Callable[[str], tuple[TailState, int]],
    merges: Merges,
) -> Iterator[int]:
    """Yield the token count after each of the ``marks`` that follow ``base_char``.

    ``marks`` must already be decomposed. ``count_prefix`` counts the tokens of everything before
    the base character followed by the given normalised text.
    """
    alphabet = byte_alphabet()

    @functools.cache
    def advance(tail: TailState, text: str) -> tuple[TailState, int]:
        return merges.advance(tail, "".join(alphabet[byte] for byte in text.encode()))

    skeleton = base_char
    marks_by_class = defaultdict(list)
    run_cache = {}
    for decomposed in marks:
        prev_skeleton = skeleton
        for mark in decomposed:
            marks_by_class[combining(mark)].append(mark)
            skeleton += mark * (len(marks_by_class[combining(mark)]) <= _SKELETON_MARKS)
        if skeleton != prev_skeleton:
            text = normalize(skeleton)
            class_ends = {
                combining(char): position for position, char in enumerate(text, 1)
            }
            classes = sorted(
                ccc
                for ccc, run in marks_by_class.items()
                if len(run) >= _SKELETON_MARKS
            )
            boundaries = [*(class_ends[ccc] for ccc in classes), len(text)]
            prefix_state = count_prefix(text[: boundaries[0]])
            segments = [text[start:end] for start, end in pairwise(boundaries)]
        tail, count = prefix_state
        for ccc, next_segment in zip(classes, segments):
            n_processed, run_tail, run_tokens = run_cache.get(
                (ccc, tail), (_SKELETON_MARKS, tail, 0)
            )
            for mark in marks_by_class[ccc][n_processed:]:
                run_tail, delta = advance(run_tail, mark)
                run_tokens += delta
            run_cache[ccc, tail] = len(marks_by_class[ccc]), run_tail, run_tokens
            tail, delta = advance(run_tail, next_segment)
            count += run_tokens + delta
        yield count
